"""Page patterns, in Java's regex dialect, for the platform's Brazilian-Portuguese pages.

Every pattern is compiled with ``(?dU)``: ``d`` makes ``\\n`` the only line terminator (so ``.``
crosses ``\\r`` and U+2028 but never a line feed) and ``U`` gives ``\\w``, ``\\d`` and ``\\s`` their
Unicode meaning. Never add ``(?s)``: the trending section depends on ``.`` stopping at a line feed.

Patterns are templates over the site's hosts and brand, so the same parser reads any mirror of the
platform; ``{site}`` and ``{img}`` are regex-escaped host names, ``{brand}`` the page-title suffix.
A field with several patterns tries them in order; the first that matches wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

FLAGS = "(?dU)"


@dataclass(frozen=True)
class Site:
    """Hosts and brand of the crawled platform."""

    host: str = "www.vidtube.example"
    image_host: str = "img.vidtube.example"
    brand: str = "VidTube"

    @property
    def watch_prefix(self) -> str:
        return f"https://{self.host}/watch?v="

    @property
    def channel_prefix(self) -> str:
        return f"http://{self.host}/channel/"

    @property
    def thumb_prefix(self) -> str:
        return f"http://{self.image_host}/vi/"


DEFAULT_SITE = Site()

# Markup normalisation: a two-attribute meta/link tag, key attribute first, value attribute second.
TAG_ORDER = r'<(meta|link) ((?:name|itemprop|property|rel)="[^"]*") ((?:content|href)="[^"]*")\s*/?>'
TAG_ORDER_REPLACEMENT = "<$1 $3 $2/>"

# Trending feed: the section between the first and last marker of one line, and its watch links.
TRENDING_SECTION = r"FEtrending.*FEtrending"
WATCH_LINK = r'"url":"/watch\?v=([^"]*)"'

# Watch-page fields, in fallback order per field.
VIDEO_PATTERNS = {
    "title": [r'</title><meta content="(.*?)"'],
    "channel_id": [
        r'"externalChannelId":"([^"]{1,50})"',
        r'<link href="http://{site}/@(.{1,30}?)"',
    ],
    "likes": [r'\\"Gostei\\" com mais (.*?) pessoas'],
    "views": [r'"views":\{"simpleText":"(.{1,50}?) visualizações'],
    "comments": [r'Comentários"\}\]\},"contextualInfo":\{"runs":\[\{"text":"(.{1,20}?)"'],
    "duration": [
        r',"approxDurationMs":"(.{1,30}?)"\}',
        r'"approxDurationMs":"(\d+?)"',
    ],
    "date": [r'itemprop="datePublished"/><meta content="(.{1,30}?)"'],
    "thumb": [r'"thumbnails":\[\{"url":"https://{img}/vi/([\w-]{11})/hqdefault\.jpg'],
    "family_friend": [r'"isFamilySafe":\s*([^,]+)'],
}

# About-page fields, in fallback order per field.
CHANNEL_PATTERNS = {
    "channel_id": [r'"iosAppArguments":"https://{site}/channel/(.{1,30}?)"'],
    "channel_name": [
        r"<title>(.{1,40}?) - {brand}",
        r'<meta content="Canal (.{1,40})"',
    ],
    "icon": [
        r'"width":88,"height":88\},\{"url":"(https://.+?)",',
        r'property="og:title"/><link href="(https://.+?)"',
    ],
    "banner": [
        r'"banner":\{"thumbnails":\[\{"url":"(https://.+?)","',
        r'"banner":\{"imageBannerViewModel":\{"image":\{"sources":\[\{"url":"(https://[^"]+?)"',
    ],
    "subscriptions": [
        r'"subscriberCountText":"(.{1,20}?) inscritos',
        r'"simpleText":"(.{1,20}?) inscritos',
    ],
    "videos": [
        r'"videosCountText":\{"runs":\[\{"text":"([\d,. ]{1,20})"',
        r'"videoCountText":"([\d,.]+) vídeos"',
        r'"text":\{"content":"([\d,.]+) vídeos"',
    ],
    "views": [r'"viewCountText":"(.{1,30}?) visualizações'],
    "date_creation": [r'"joinedDateText":\{"content":"Inscreveu-se em (.{1,30}?)"'],
    "channel_location": [r'"country":"(.{1,30}?)"'],
}

# Portuguese join date, anchored at the start: day, abbreviated month with its dot, year.
PT_DATE = r"^(\d{1,2}) de (\w{3}\.) de (\d{4})"

# Abbreviated Portuguese month names and their numbers.
PT_MONTHS = {
    "jan.": 1, "fev.": 2, "mar.": 3, "abr.": 4, "mai.": 5, "jun.": 6,
    "jul.": 7, "ago.": 8, "set.": 9, "out.": 10, "nov.": 11, "dez.": 12,
}

# Compact-count suffixes and their multipliers ("1,5 mil", "2 mi de").
COMPACT_MULTIPLIERS = {"mil": 1_000, "mi": 1_000_000}


def compile_pattern(template: str, site: Site = DEFAULT_SITE) -> str:
    """Fill a template with the site's escaped hosts and prefix the dialect flags."""
    filled = (
        template.replace("{site}", re.escape(site.host))
        .replace("{img}", re.escape(site.image_host))
        .replace("{brand}", re.escape(site.brand))
    )
    return FLAGS + filled


def field_patterns(table: str, site: Site = DEFAULT_SITE) -> dict[str, list[str]]:
    source = VIDEO_PATTERNS if table == "videos" else CHANNEL_PATTERNS
    return {name: [compile_pattern(p, site) for p in pats] for name, pats in source.items()}
