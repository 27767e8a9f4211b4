"""Business constants of the analysis, gathered in one frozen object.

Every operator that needs a threshold takes a ``Settings`` argument defaulting
to ``DEFAULTS``, so a team can re-run the whole analysis with other cut-offs
without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Ad rows whose rounded click-through rate exceeds this are click spikes.
    max_daily_ctr: float = 0.5
    # Quantile of campaign CTR and CVR below which a campaign is flagged.
    flag_quantile: float = 0.25
    # Campaigns returning less than this per dollar get the low-ROAS flag.
    min_roas: float = 1.5
    # Upper bounds (inclusive) of the Poor, Below Average and Good tiers.
    tier_cuts: tuple[float, float, float] = (0.5, 1.5, 3.0)
    # Tier names from worst to best.
    tier_names: tuple[str, str, str, str] = ("Poor", "Below Average", "Good", "Excellent")
    # A campaign with at least this many flags is an underperformer.
    min_flags: int = 2
    # ROAS below which spend counts as wasted.
    break_even_roas: float = 1.0
    # Size of the top-k and bottom-k campaign lists.
    top_k: int = 10
    # Rows shown by the master preview.
    preview_rows: int = 5
    # Largest allowed rank error, as a fraction of the count, of the
    # approximate thresholds.
    approx_rank_error: float = 0.01


DEFAULTS = Settings()

# The five standard channels of the type-by-channel ROAS matrix, with the
# output column each one fills.  Other channels only count in the overall mean.
MATRIX_CHANNELS: tuple[tuple[str, str], ...] = (
    ("Email", "email_roas"),
    ("Paid Search", "paid_search_roas"),
    ("Social Media", "social_roas"),
    ("Display", "display_roas"),
    ("Referral", "referral_roas"),
)

# Recommended action per flag count in the underperformer report.
ACTION_PAUSE = "PAUSE IMMEDIATELY"
ACTION_REVIEW = "REVIEW & OPTIMIZE"
ACTION_MONITOR = "MONITOR"
