"""Reading pages after a layout change: patterns learned from pages whose stored values are known."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.patterns import DEFAULT_SITE, Site
from ..operators.markup import normalise_markup
from ..operators.records import parse_channels, parse_videos
from ..operators.wrappers import learn_patterns, read_fields
from ..sources.tables import read_captures

log = logging.getLogger(__name__)

#: How each field is written in a page.
FORMS = {
    "video": {"title": "text", "channel_id": "text", "channel_link": "text", "likes": "grouped", "views": "grouped", "comments": "compact",
              "duration": "clock", "date": "date", "thumb": "text", "family_friend": "bool"},
    "channel": {"channel_id": "text", "channel_name": "text", "icon": "text", "banner": "text", "subscriptions": "compact", "videos": "grouped",
                "views": "grouped", "date_creation": "pt_date", "channel_location": "text"},
}


def around_ids(site: Site = DEFAULT_SITE) -> dict[str, tuple[str, str]]:
    """Fixed text before and after the id in stored links; only the id stands in the page."""
    return {"channel_link": (site.channel_prefix, ""), "thumb": (site.thumb_prefix, "/maxresdefault.jpg")}


def example_pages(pages: DataFrame, records: dict[str, DataFrame], site: Site = DEFAULT_SITE) -> DataFrame:
    """Pages (``id, kind, page``) with the stored values of ``records`` (by kind, keyed by ``capture_id``) as examples."""
    links, out = around_ids(site), None
    def written(field: str) -> Column:
        before, after = links.get(field, ("", ""))
        text = F.col(field).cast("string")
        return text.substr(F.lit(len(before) + 1), F.length(text) - len(before) - len(after)) if before else text
    for kind, forms in FORMS.items():
        values = records[kind].select(F.col("capture_id").alias("id"), F.array(*[
            F.struct(F.lit(field).alias("field"), F.lit(form).alias("form"), written(field).alias("value")) for field, form in forms.items()]).alias("values"))
        rows = pages.where(F.col("kind") == kind).join(values, "id")
        out = rows if out is None else out.unionByName(rows)
    return out


def relearned_fields(spark: SparkSession, known: DataFrame, records: dict[str, DataFrame], unknown: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """``capture_id, kind, field, value`` of the ``unknown`` captures, read with patterns learned from the ``known`` ones."""
    normal = lambda captures: captures.where(F.col("kind").isin(*FORMS) & F.col("html").isNotNull()).select(
        F.col("capture_id").alias("id"), "kind", normalise_markup("html").alias("page"))
    patterns, missing = learn_patterns(spark, example_pages(normal(known), records, site))
    for r in missing.collect():
        log.warning("%s.%s: %s examples are too few to learn from", r.kind, r.field, r.examples)
    links = around_ids(site)
    whole = F.coalesce(*[F.when(F.col("field") == field, F.concat(F.lit(before), F.col("value"), F.lit(after))) for field, (before, after) in links.items()],
                       F.when(~F.col("field").isin(*links), F.col("value")))
    return read_fields(normal(unknown), patterns, FORMS).select(F.col("id").alias("capture_id"), "kind", "field", whole.alias("value"))


def pattern_relearn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of every second capture, read with patterns learned from the records of the others."""
    pages = read_captures(spark, tables_dir)
    known, unknown = pages.where(F.col("capture_id") % 2 == 0), pages.where(F.col("capture_id") % 2 != 0)
    return relearned_fields(spark, known, {"video": parse_videos(known), "channel": parse_channels(known)}, unknown)
