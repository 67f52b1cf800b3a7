"""Column expressions shared by the operators."""

from sandflow.functions.keys import (
    compat_conversation_key,
    conversation_key,
    epoch_micros_to_ntz,
    hour_of,
    node_key,
    normalize_ptr_name,
    seconds_between,
)

__all__ = [
    "compat_conversation_key",
    "conversation_key",
    "epoch_micros_to_ntz",
    "hour_of",
    "node_key",
    "normalize_ptr_name",
    "seconds_between",
]
