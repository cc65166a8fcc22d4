"""Column expressions shared by the operators."""

from starpulse.functions.columns import (
    LONG_MIN,
    crawl_batch_stamp,
    crawl_date,
    hour_slot,
    iso_utc_text,
    language_id,
    md5_id,
    parse_iso_timestamp,
    slot_start,
    utc_date_text,
)
from starpulse.functions.json import is_json_object
