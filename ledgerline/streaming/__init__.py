"""Structured Streaming jobs: NDJSON file ingestion and raw-to-staging upserts."""

from ledgerline.streaming.ingest import start_ndjson_ingest
from ledgerline.streaming.staging import merge_into_staging, start_raw_to_staging

__all__ = ["start_ndjson_ingest", "merge_into_staging", "start_raw_to_staging"]
