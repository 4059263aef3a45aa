"""Creative attributes derived from ad and campaign naming conventions.

Two ad naming conventions coexist. New-style names start with ``B`` and three
digits and separate fields with ``' - '``; every other name is legacy and
separates fields with ``'_'``. Fields are taken by zero-based position and are
not trimmed; a position past the last field is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_NAMING, NamingConfig
from adpulse.functions.parsing import trim_space

# Positional fields of new-style names: column -> token index.
NEW_STYLE_FIELDS: dict[str, int] = {
    "Brief_Number": 0,
    "Hook": 1,
    "Parent_Brief_Id": 3,
    "Angle": 4,
    "Copywriter": 6,
    "Week_Tag": 9,
    "Awareness": 10,
}
# Positional fields of legacy names: column -> token index.
LEGACY_FIELDS: dict[str, int] = {
    "Brief_Number": 0,
    "SubAngle": 3,
    "Angle": 5,
    "Copywriter": 6,
    "Actor": 8,
    "Script": 9,
    "Mechanism": 10,
    "ScrollStopper_3sec_vid_ID": 11,
    "Hook_text_3secs_ID": 12,
    "RootCause": 13,
}
# Output order of the positional columns.
FIELD_ORDER: tuple[str, ...] = (
    "Brief_Number", "Hook", "Parent_Brief_Id", "Angle", "Copywriter", "NA_Col",
    "Week_Tag", "Awareness", "SubAngle", "Actor", "Script", "Mechanism",
    "ScrollStopper_3sec_vid_ID", "Hook_text_3secs_ID", "RootCause",
)


def literal_regex(text: str) -> str:
    """Java regex matching ``text`` literally."""
    return r"\Q" + text + r"\E"


def is_new_style(name: Column, cfg: NamingConfig = DEFAULT_NAMING) -> Column:
    return name.rlike(cfg.new_style_pattern)


def tokens(name: Column, sep: str) -> Column:
    """All fields of ``name`` split on the literal ``sep`` (trailing empties kept).

    ``''`` is one empty field, as in SQL ``SPLIT`` (Spark alone would return none).
    """
    return F.when(name == "", F.array(F.lit(""))).otherwise(F.split(name, literal_regex(sep), -1))


def token(name: Column, sep: str, index: int) -> Column:
    return F.get(tokens(name, sep), index)


class NameParts:
    """The convention test and both token lists of one name column, built once.

    Every positional field reuses them, which keeps the expression tree (and
    the per-row work after common-subexpression elimination) small.
    """

    def __init__(self, name: Column, cfg: NamingConfig = DEFAULT_NAMING):
        self.name = name
        self.cfg = cfg
        self.new = is_new_style(name, cfg)
        self.new_tokens = tokens(name, cfg.new_style_sep)
        self.legacy_tokens = tokens(name, cfg.legacy_sep)

    def field(self, column: str) -> Column:
        if column == "NA_Col":
            return F.when(self.new, F.lit("NA"))
        expr = None
        if column in NEW_STYLE_FIELDS:
            expr = F.when(self.new, F.get(self.new_tokens, NEW_STYLE_FIELDS[column]))
        if column in LEGACY_FIELDS:
            legacy = F.get(self.legacy_tokens, LEGACY_FIELDS[column])
            expr = F.when(~self.new, legacy) if expr is None else expr.when(~self.new, legacy)
        if expr is None:
            raise KeyError(column)
        return expr

    def strategist(self) -> Column:
        """First substring rule (ASCII case ignored) wins; else the legacy strategist token."""
        expr = None
        for text, label in self.cfg.strategist_rules:
            hit = self.name.rlike("(?i)" + literal_regex(text))
            expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
        return expr.when(~self.new, F.get(self.legacy_tokens, self.cfg.legacy_strategist_token))


def name_field(name: Column, column: str, cfg: NamingConfig = DEFAULT_NAMING) -> Column:
    """One positional attribute of an ad name under whichever convention it follows."""
    return NameParts(name, cfg).field(column)


def extract_tag(name: Column, pattern: str) -> Column:
    """Upper-cased first group of the leftmost match of ``pattern``; NULL if none."""
    hit = F.regexp_extract(name, pattern, 1)
    return F.upper(F.when(hit != "", hit))


def iteration_tag(name: Column, cfg: NamingConfig = DEFAULT_NAMING) -> Column:
    return F.coalesce(extract_tag(name, cfg.iteration_pattern), F.lit(cfg.iteration_default))


def creative_type(name: Column, cfg: NamingConfig = DEFAULT_NAMING) -> Column:
    return F.when(is_new_style(name, cfg), extract_tag(name, cfg.creative_type_new_pattern)).otherwise(
        extract_tag(name, cfg.creative_type_legacy_pattern)
    )


def editor_tag(name: Column, cfg: NamingConfig = DEFAULT_NAMING) -> Column:
    return extract_tag(name, cfg.editor_pattern)


def product_tag(name: Column, cfg: NamingConfig = DEFAULT_NAMING) -> Column:
    return extract_tag(name, cfg.product_pattern)


def strategist(name: Column, cfg: NamingConfig = DEFAULT_NAMING) -> Column:
    """First substring rule (ASCII case ignored) wins; else the legacy strategist token."""
    return NameParts(name, cfg).strategist()


def week_number(name: Column, cfg: NamingConfig = DEFAULT_NAMING) -> Column:
    hit = F.regexp_extract(name, cfg.week_pattern, 1)
    return F.when(hit != "", hit.try_cast("bigint"))


def launch_date(name: Column, as_of: dt.date, cfg: NamingConfig = DEFAULT_NAMING) -> Column:
    """New-style names: 1 January of ``as_of``'s year plus (week - 1) x 7 days.

    NULL when that is past the last day a date can hold, 9999-12-31.
    """
    weeks = week_number(name, cfg)
    start = dt.date(as_of.year, 1, 1)
    last_week = (dt.date.max - start).days // 7 + 1
    return F.when(is_new_style(name, cfg) & (weeks <= last_week),
                  F.date_add(F.lit(start), ((weeks - 1) * 7).cast("int")))


def campaign_tokens(campaign: Column) -> Column:
    """Trimmed campaign name split on ``'>'`` when it has one, else on ``'-'``."""
    trimmed = trim_space(campaign)
    return F.when(campaign.contains(">"), F.split(trimmed, ">", -1)).otherwise(F.split(trimmed, "-", -1))


def campaign_type(campaign: Column) -> Column:
    return F.get(campaign_tokens(campaign), 1)


def campaign_format(campaign: Column) -> Column:
    return F.get(campaign_tokens(campaign), 2)
