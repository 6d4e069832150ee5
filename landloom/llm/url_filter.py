"""Allow or block URLs by a few rules and a list of any length, in built-in functions only.

A blocked Bloom filter of the list (Putze, Sanders and Singler, 2007) clears most URLs where they
lie. Only its possible hits are shuffled to an exact hash join, which removes the false ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from landloom.llm.columns import lower_ascii
from landloom.llm.joins import ENTRY_BYTES, join_group_stats
from landloom.operators.lineage import scratch_table_with_metrics, scratch_table
from landloom.operators.sizing import broadcast_limit

# A block is as long as a cache line. A URL sets one bit in each of its 64-bit words.
BLOOM_BLOCK_WORDS = 8
BITS_PER_URL = 16
BLOCKLIST_URLS_PER_TASK = 1_000_000
# Query parameters that say where a visitor came from and not what the page shows.
TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|ref|fbclid|gclid|msclkid)(=|$)"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


@dataclass(frozen=True)
class UrlRule:
    """A verdict on the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the path, in lower case; empty without ``://``."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for all URLs of a page, or null if there is no host.

    The scheme, user, ``www.``, default port, trailing slash, tracking parameters and fragment are
    left out, and the other parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = split(regexp_extract(url, _URL_PATTERN, 3), "&")
    parameters = F.filter(
        parameters, lambda each: (each != "") & ~each.rlike(TRACKING_PARAM_PATTERN)
    )
    query = array_join(sort_array(parameters), "&")
    whole = concat(host, rtrim(url_path(url), lit("/")), lit("?"), query)
    return when(url_host(url) != "", rtrim(whole, lit("?")))


def _bloom_block_index(key: Column, blocks: int) -> Column:
    return pmod(xxhash64(key), lit(blocks))


def _bloom_masks(bits: Column) -> list[Column]:
    """The bit of each word of a block that a hash stands for."""
    places = (
        shiftrightunsigned(bits, 6 * word).bitwiseAND(63)
        for word in range(BLOOM_BLOCK_WORDS)
    )
    one = lit(1).cast("long")
    return [call_function("shiftleft", one, place.cast("int")) for place in places]


def _probe_bloom_filter(urls: DataFrame, listed: DataFrame, blocks: int) -> DataFrame:
    """Add ``possible_hit``, which is true for every listed ``key`` and for few others."""
    hashes = {
        "block": _bloom_block_index(col("key"), blocks),
        "bits": xxhash64(lit(1), "key"),
    }
    masks = _bloom_masks(col("bits"))
    bloom = listed.withColumns(hashes).groupBy("block")
    bloom = bloom.agg(array(*map(bit_or, masks)).alias("words"))
    all_set = reduce(
        and_, (col("words")[at].bitwiseAND(m) != 0 for at, m in enumerate(masks))
    )
    hit = coalesce(col("key").isNotNull() & all_set, lit(False))
    probed = urls.withColumns(hashes).join(broadcast(bloom), "block", "left")
    return probed.select(*urls.columns, hit.alias("possible_hit"))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    fitting = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return coalesce(*fitting, lit(None).cast("struct<name string, verdict string>"))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = BITS_PER_URL,
) -> DataFrame:
    """One row per (``page_id``, ``url``) with its host, path, rule and ``verdict``.

    The longest fitting rule decides, and of equally long ones the first. Without one, a page is
    blocked if it is ``listed``: its canonical URL is that of a ``url`` in ``blocklist``. A URL that
    is null or has no ``://`` has an empty host and path, and is allowed. Repeated pages are each
    returned, and repeated entries of the list count once.

    The filter never outgrows the broadcast limit. A longer list only sends more URLs to the join.
    """
    url = col("url")
    listed = blocklist.select(canonical_url(url).alias("key")).distinct()
    listed, found = scratch_table_with_metrics(listed, n=count("*"))
    most_blocks = broadcast_limit(pages.sparkSession) // (
        8 * BLOOM_BLOCK_WORDS + ENTRY_BYTES
    )
    blocks = max(
        min(
            math.ceil(found["n"] * bits_per_url / (64 * BLOOM_BLOCK_WORDS)), most_blocks
        ),
        1,
    )
    parts = [url_host(url).alias("host"), url_path(url).alias("path")]
    urls = pages.select("page_id", *parts, canonical_url(url).alias("key"))
    urls = scratch_table(_probe_bloom_filter(urls, listed, blocks))

    hits = urls.filter("possible_hit")
    hash_tables = listed.repartition(
        found["n"] // BLOCKLIST_URLS_PER_TASK + 1, "key"
    ).hint("shuffle_hash")
    confirmed = (
        hits.groupBy("key").agg(count("*").alias("n_rows")).join(hash_tables, "key")
    )
    hits = join_group_stats(hits, col("key"), confirmed, "entry")
    judged = hits.unionByName(urls.filter("NOT possible_hit"), allowMissingColumns=True)

    is_listed = col("entry").isNotNull()
    return judged.withColumn("rule", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", when(is_listed, "block").otherwise("allow")).alias(
            "verdict"
        ),
        col("key").alias("canonical_url"),
        "possible_hit",
        is_listed.alias("listed"),
    )
