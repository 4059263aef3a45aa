"""Frozen configuration objects.

Every threshold, label, pattern and action type the jobs use lives here, so a
team can change a rule without touching the operators. The defaults are the
production rules of the winner programme.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TierConfig:
    """Winner tiers: cumulative spend bands, minimum return on spend, bonuses.

    A day qualifies when running spend >= ``min_spend`` and running revenue >=
    ``min_roas`` x running spend. Its level is the number of ``level_floors``
    the running spend has reached (1, 2 or 3 with the defaults).
    """

    # Spend floors of levels 1, 2 and 3.
    level_floors: tuple[int, ...] = (1000, 5000, 20000)
    # Minimum cumulative return on ad spend, as a decimal string for exact maths.
    min_roas: str = "1.6"
    # Bonus paid for the highest level reached: level -> amount (not cumulative).
    bonuses: tuple[tuple[int, int], ...] = ((1, 25), (2, 50), (3, 150))
    # Minimum monthly spend for an ad name to take part in the monthly ranking.
    min_monthly_spend: int = 100

    @property
    def min_spend(self) -> int:
        return self.level_floors[0]

    def label(self, level: int) -> str:
        return f"Level {level} Winner"


@dataclass(frozen=True)
class NamingConfig:
    """Ad naming conventions and the tag patterns searched in ad names."""

    # A name is new-style when it matches this (case-sensitive, untrimmed).
    new_style_pattern: str = r"^B[0-9]{3}"
    # Token separators of new-style and legacy names (literal strings).
    new_style_sep: str = " - "
    legacy_sep: str = "_"
    # Tag patterns; the leftmost match (first group) is upper-cased.
    iteration_pattern: str = r"(?i)(?:^|[\s\-])(IT|NN)(?:[\s\-]|$)"
    iteration_default: str = "NN"
    creative_type_new_pattern: str = r"(?i)(Mini A|B|V|MF|L)"
    creative_type_legacy_pattern: str = r"(?i)(F|G|D|E|X)"
    editor_pattern: str = r"(?i)(B|A|L|O|H)"
    product_pattern: str = r"(?i)(IO|THS)"
    # Week tag used for the planned launch date (case-sensitive).
    week_pattern: str = r"WK\s?(\d+)"
    # Strategist rules: (substring, label); the first case-insensitive hit wins.
    strategist_rules: tuple[tuple[str, str], ...] = (
        ("lc", "strategist_a"),
        ("addo", "strategist_b"),
        ("cppn", "strategist_c"),
        ("jkk", "strategist_b"),
    )
    # Legacy token that is the strategist when no rule matches.
    legacy_strategist_token: int = 5


@dataclass(frozen=True)
class IngestConfig:
    """Fallback-feed extraction rules."""

    # Action types of the counts taken from the ``actions`` list.
    purchase_type: str = "purchase"
    add_to_cart_type: str = "add_to_cart"
    three_second_view_type: str = "video_view"
    # Checkout count: first non-zero of these, in priority order.
    checkout_types: tuple[str, ...] = (
        "omni_initiated_checkout",
        "offsite_conversion.fb_pixel_initiate_checkout",
        "initiations",
    )
    # Type counted in ``video_p100_watched_actions`` for full completions.
    p100_type: str = "video_p100_watched"
    # Type summed in ``video_play_actions`` for plays.
    video_play_type: str = "video_view"
    # Types accepted for each conversion value, in the value and cost lists.
    purchase_value_types: tuple[str, ...] = ("purchase", "omni_purchase")
    cart_value_types: tuple[str, ...] = ("omni_add_to_cart", "add_to_cart")
    # When a value list has no positive value, use count x unit cost instead.
    # That product is a cost-based figure, so reports can switch it off.
    cost_fallback: bool = True
    # Play times in the fallback feed are milliseconds.
    play_time_divisor: float = 1000.0
    # Prefix that turns an effective story id into a post URL.
    story_url_prefix: str = "https://www.facebook.com/"


@dataclass(frozen=True)
class AlertConfig:
    """Queue, ledger and alert-outbox rules."""

    # Prefixes that mark an ad-platform URL (plain, case-sensitive prefix test).
    platform_prefixes: tuple[str, ...] = ("https://facebook.com", "https://www.facebook.com")
    # Ledger labels decoded to a level; other spellings decode to nothing.
    ledger_level_labels: tuple[tuple[str, int], ...] = (
        ("Level 1", 1),
        ("Level 2", 2),
        ("Level 3", 3),
    )
    segment: str = "Default"
    progression_path: str = "New Winner"
    delivered_status: str = "delivered"


@dataclass(frozen=True)
class RunDates:
    """Dates that pin a run: the run date, the fetch range of the feed and the days of scheduled winner runs."""

    as_of: dt.date = dt.date(2025, 12, 31)
    since: dt.date = dt.date(2025, 7, 1)
    until: dt.date = dt.date(2025, 12, 31)
    first_run: dt.date = dt.date(2025, 12, 1)
    last_run: dt.date = dt.date(2026, 1, 4)


# Ledger decoding that also reads the queue's own spelling ('Level n Winner'), for
# ledgers filled from the queue.
BOTH_LEDGER_SPELLINGS = AlertConfig(ledger_level_labels=(
    ("Level 1", 1), ("Level 2", 2), ("Level 3", 3),
    ("Level 1 Winner", 1), ("Level 2 Winner", 2), ("Level 3 Winner", 3),
))

DEFAULT_TIERS = TierConfig()
DEFAULT_NAMING = NamingConfig()
DEFAULT_INGEST = IngestConfig()
DEFAULT_ALERTS = AlertConfig()
DEFAULT_DATES = RunDates()


@dataclass(frozen=True)
class JobConfig:
    """All rule sets of one run."""

    tiers: TierConfig = field(default_factory=TierConfig)
    naming: NamingConfig = field(default_factory=NamingConfig)
    ingest: IngestConfig = field(default_factory=IngestConfig)
    alerts: AlertConfig = field(default_factory=AlertConfig)
    dates: RunDates = field(default_factory=RunDates)
