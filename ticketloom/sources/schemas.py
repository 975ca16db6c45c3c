"""Schemas of the ten input tables."""

# The 15 retailer features, in the order the model expects.
RETAILER_FEATURES = (
    "total_claims",
    "total_claim_amount",
    "avg_claim_amount",
    "median_claim_amount",
    "max_claim_amount",
    "claim_amount_std",
    "large_claim_ratio",
    "avg_claim_hour",
    "claim_hour_std",
    "off_hours_ratio",
    "avg_days_since_draw",
    "min_days_since_draw",
    "same_day_claim_ratio",
    "claims_per_month",
    "top10_amount_ratio",
)

# Claims that have not been investigated yet lack this label, so it is read as null.
OPTIONAL_COLUMNS = frozenset({"is_anomalous"})

# Timestamp of the nightly load that ingested the row. Only load-based jobs request it.
LOAD_TIME = {"loaded_at": "timestamp_ntz"}

TABLE_SCHEMAS = {
    "game_settings": {
        "game_name": "string",
        "source_file": "string",
        "jackpot_exponent": "double",
        "draw_days": "array<int>",
        "use_prior_jackpot": "boolean",
    },
    "draw_sheet_rows": {
        "source_file": "string",
        "sheet_row": "int",
        "jackpot_date": "string",
        "draw_sales": "string",
        "jackpot": "string",
    },
    "draw_workbooks": {
        "delivery_id": "bigint",
        "source_file": "string",
        "delivered_at": "timestamp_ntz",
        "content": "binary",
    },
    "daily_sales": {
        "calendar_date": "date",
        "fiscal_year": "int",
        "fiscal_quarter": "int",
        "fiscal_month": "int",
        "fiscal_week": "int",
        "game_name": "string",
        "game_sub_type": "string",
        "ticket_price": "double",
        "jackpot_amount": "double",
        "total_sale_amount": "double",
    },
    "location_weekly_sales": {
        "fiscal_year": "int",
        "fiscal_week": "int",
        "location_id": "string",
        "weekly_sale_amount": "double",
    },
    "player_transactions": {
        "transaction_id": "string",
        "player_id": "string",
        "calendar_date": "date",
        "game_name": "string",
        "game_sub_type": "string",
        "ticket_price": "double",
        "quantity": "int",
        "transaction_amount": "double",
    },
    "retailer_claims": {
        "claim_id": "string",
        "location_id": "string",
        "calendar_date": "date",
        "claim_hour": "int",
        "claim_amount": "double",
        "days_since_draw": "int",
        "is_anomalous": "boolean",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "game_name": "string",
        "horizon_days": "int",
        "jackpot_amount": "double",
    },
    "score_requests": {
        "request_id": "bigint",
        "location_id": "string",
        **dict.fromkeys(RETAILER_FEATURES, "double"),
    },
    "allocation_requests": {
        "request_id": "bigint",
        "horizon_weeks": "int",
        "top_n": "int",
    },
}
