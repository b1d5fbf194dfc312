"""Reusable relational operators built from DataFrame primitives."""

from .dedup import keep_first_by_key
from .keys import with_sequence_ids
from .lookup import (add_row_if_key_free, insert_new_keys, materialize, stack_branches,
                     stored_lookup)
from .quality import duplicate_keys, orphan_keys, orphan_keys_of, rule_violations
from .spread import spread_by_key

__all__ = ["keep_first_by_key", "with_sequence_ids", "add_row_if_key_free",
           "stored_lookup", "insert_new_keys", "materialize", "stack_branches",
           "duplicate_keys", "orphan_keys", "orphan_keys_of", "rule_violations", "spread_by_key"]
