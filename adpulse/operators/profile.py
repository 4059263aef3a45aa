"""Per-name attributes: identifying values, representative links, naming fields.

A name's attribute is made deterministic by taking it from the name's
earliest row where it is not NULL, earliest meaning smallest date, then
smallest ad id, then smallest value. That takes two steps. Rows that differ only
in date and figures are first cut down to one with their smallest date, by a hash
aggregate that runs before the shuffle; ``min`` over a struct, which has to sort
its input, then sees a few rows per ad instead of one for each of its days.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.config import DEFAULT_ALERTS, DEFAULT_NAMING, AlertConfig, NamingConfig
from adpulse.functions import naming as N
from adpulse.functions.parsing import trim_space


def earliest_value(col: str, date: str = "date", ad_id: str = "ad_id") -> Column:
    """Value of ``col`` on the earliest row where it is not NULL."""
    key = F.struct(F.col(date).alias("d"), F.col(ad_id).alias("i"), F.col(col).alias("v"))
    return F.min(F.when(F.col(col).isNotNull(), key))["v"]


def versions(rows: DataFrame, columns: Sequence[str], date: str = "date") -> DataFrame:
    """The distinct values of ``columns``, each with its ``first_date`` and ``last_date``."""
    return rows.groupBy(*columns).agg(F.min(date).alias("first_date"), F.max(date).alias("last_date"))


def ad_profile(rows: DataFrame, name: str = "ad_name", date: str = "date", ad_id: str = "ad_id",
               attributes: Sequence[tuple[str, str]] = (
                   ("ad_id", "ad_id"), ("campaign_id", "campaign_id"), ("campaign", "campaign_name"),
                   ("adset_id", "adset_id"), ("adset_name", "adset_name"),
               )) -> DataFrame:
    """One deterministic set of identifying attributes and the latest date per name."""
    seen = versions(rows, list(dict.fromkeys([name, ad_id, *(src for src, _ in attributes)])), date)
    aggs = [earliest_value(src, "first_date", ad_id).alias(dst) for src, dst in attributes]
    return seen.groupBy(F.col(name).alias("ad_name")).agg(*aggs, F.max("last_date").alias("latest_date"))


def _greatest(rows: DataFrame, value: str, alias: str) -> DataFrame:
    """Greatest string per ad name, found among the distinct ones."""
    # Counted and looked at, since Spark drops a plain distinct below a maximum and then sorts all rows.
    seen = rows.groupBy("ad_name", value).agg(F.count("*").alias("n"))
    return seen.groupBy("ad_name").agg(F.max(F.when(F.col("n") > 0, F.col(value))).alias(alias))


def max_creative_link(rows: DataFrame, name: str = "ad_name", link: str = "link_url") -> DataFrame:
    """Greatest non-NULL raw link per name (code-point order, untrimmed)."""
    links = rows.where(F.col(link).isNotNull()).select(F.col(name).alias("ad_name"), F.col(link).alias("link"))
    return _greatest(links, "link", "max_ad_creative_link")


def on_platform(url: Column, cfg: AlertConfig = DEFAULT_ALERTS) -> Column:
    """Whether a URL starts with an ad-platform prefix: a plain, case-sensitive test, so look-alike hosts pass."""
    return F.coalesce(reduce(Column.__or__, (url.startswith(p) for p in cfg.platform_prefixes)), F.lit(False))


def platform_url(rows: DataFrame, name: str = "ad_name", url: Column | None = None,
                 cfg: AlertConfig = DEFAULT_ALERTS) -> DataFrame:
    """Greatest URL per name among those of the ad platform."""
    u = trim_space(F.col("link_url")) if url is None else url
    urls = rows.select(F.col(name).alias("ad_name"), u.alias("u")).where(on_platform(F.col("u"), cfg))
    return _greatest(urls, "u", "creative_facebook_url")


def name_fields(names: DataFrame, name: str = "ad_name", cfg: NamingConfig = DEFAULT_NAMING) -> DataFrame:
    """The positional attributes of each name under its naming convention."""
    parts = N.NameParts(F.col(name), cfg)
    return names.select(F.col(name).alias("ad_name"), *[parts.field(c).alias(c) for c in N.FIELD_ORDER])


def name_tags(names: DataFrame, name: str = "ad_name", cfg: NamingConfig = DEFAULT_NAMING) -> DataFrame:
    n = F.col(name)
    return names.select(
        n.alias("ad_name"),
        N.iteration_tag(n, cfg).alias("Iteration_X_NetNew"),
        N.creative_type(n, cfg).alias("CreativeType"),
        N.editor_tag(n, cfg).alias("Editor"),
        N.product_tag(n, cfg).alias("Product"),
    )


def name_attributes(names: DataFrame, as_of, name: str = "ad_name",
                    cfg: NamingConfig = DEFAULT_NAMING, keep: Sequence[str] = ()) -> DataFrame:
    """Every attribute derived from the name alone, computed once per distinct name.

    ``keep`` lists further columns of ``names`` to carry along.
    """
    n = F.col(name)
    parts = N.NameParts(n, cfg)
    fields = {c: parts.field(c) for c in N.FIELD_ORDER}
    return names.select(
        n.alias("ad_name"),
        *keep,
        *[expr.alias(c) for c, expr in fields.items()],
        N.iteration_tag(n, cfg).alias("Iteration_X_NetNew"),
        N.creative_type(n, cfg).alias("CreativeType"),
        N.editor_tag(n, cfg).alias("Editor"),
        N.product_tag(n, cfg).alias("Product"),
        parts.strategist().alias("CreativeStrategist"),
        N.launch_date(n, as_of, cfg).alias("Ad_Launch_Date"),
    )


def distinct_names(rows: DataFrame, name: str = "ad_name") -> DataFrame:
    return rows.select(F.col(name).alias("ad_name")).distinct()
