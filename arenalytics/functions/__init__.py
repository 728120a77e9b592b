"""Column expressions shared by operators; all run inside Spark's code generation."""

from .columns import (
    explain_rules,
    flag_indicator,
    not_missing,
    round_half_up,
    row_hash,
    safe_ratio,
    scaled_round,
)
