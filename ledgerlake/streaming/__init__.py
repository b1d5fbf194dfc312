"""Purchase-invoice messages: decode, quarantine, publish, stream to bronze,
monitor per hour and merge into silver purchases."""

from .events import (decode_purchase_events, late_purchase_events, mark_bad_messages,
                     purchase_event_values, purchase_events_quarantine)
from .ingest import (kafka_stream, merge_into_silver, message_register, purchase_events_by_hour,
                     purchase_stream_to_bronze, purchase_stream_to_silver,
                     purchase_stream_with_quarantine, read_streamed_bronze)
from .repeats import purchase_stream_without_repeats

__all__ = ["decode_purchase_events", "late_purchase_events", "mark_bad_messages",
           "purchase_event_values", "purchase_events_quarantine", "kafka_stream",
           "purchase_events_by_hour", "purchase_stream_to_bronze",
           "purchase_stream_with_quarantine", "read_streamed_bronze",
           "merge_into_silver", "message_register", "purchase_stream_to_silver",
           "purchase_stream_without_repeats"]
