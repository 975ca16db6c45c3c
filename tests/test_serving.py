"""Tests for cold-start serving, where models must be trained first."""

import threading
from unittest import mock

from ticketloom.sources.model_store import ModelStore
from ticketloom.streaming.serving import stream_serve_requests


def test_trains_models_concurrently_and_serves_all_request_types(spark, small_dir):
    original_publish = ModelStore.publish
    barrier = threading.Barrier(3, timeout=300)

    def publish_after_barrier(*args, **kwargs):
        barrier.wait()
        original_publish(*args, **kwargs)

    with mock.patch.object(ModelStore, "publish", publish_after_barrier):
        outcomes = stream_serve_requests(spark, small_dir).collect()
    answered_kinds = {
        outcome.kind for outcome in outcomes if outcome.status == "answered"
    }
    assert answered_kinds == {"forecast", "score", "allocation"}
