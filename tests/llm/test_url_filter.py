import pytest
from pyspark.sql.functions import col, format_string, greatest, lit

from landloom.llm.url_filter import UrlRule, classify_urls
from tests.llm.texts import index_by_id, with_conflicting_columns

RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
)
LISTED_URLS = [
    "https://bad.example.org/page?b=2&a=1",
    "http://example.com/de/listed",
    "nonsense",
    None,
] * 2

# Each case is an input URL followed by the expected host, path, rule and verdict.
CASES = [
    (
        "http://Blog.EXAMPLE.com/en/X?q#f",
        "blog.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com?to=x://y/en/", "example.com", "", None, "allow"),
    ("http://example.com/de/listed", "example.com", "/de/listed", "com/", "allow"),
    ("http://É.example/", "É.example", "/", None, "allow"),
    (
        "x://WWW.bad.example.org:443/page/?a=1&utm_id=7&b=2#top",
        "www.bad.example.org:443",
        "/page/",
        None,
        "block",
    ),
    ("https://bad.example.org/page?a=1", "bad.example.org", "/page", None, "allow"),
    ("https://bad.example.org/PAGE?b=2&a=1", "bad.example.org", "/PAGE", None, "allow"),
    (
        "http://a.example/" + "x" * 100_000,
        "a.example",
        "/" + "x" * 100_000,
        None,
        "allow",
    ),
    ("nonsense", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture
def pages(spark):
    return lambda urls: spark.createDataFrame(
        [*enumerate(urls)], "page_id long, url string"
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_rules_take_precedence_over_blocklist(pages, configure, broadcast_bytes):
    configure({"spark.landloom.broadcastBytes": str(broadcast_bytes)})
    pages_df = with_conflicting_columns(
        pages(case[0] for case in CASES), "host", "block", "rule"
    )
    actual = index_by_id(classify_urls(pages_df, pages(LISTED_URLS), RULES), "page_id")
    assert [actual[page_id][1:5] for page_id in sorted(actual)] == [
        case[1:] for case in CASES
    ]


@pytest.mark.parametrize(
    ("bits_per_url", "least", "most"), [(16, 0, 0.005), (2, 0.5, 1)]
)
def test_join_removes_bloom_filter_false_positives(spark, bits_per_url, least, most):
    # Skew the join key: a third of the pages share one blocklisted URL.
    url = format_string("http://site.example/%d", greatest(col("id") - 10_000, lit(0)))
    pages_df = spark.range(30_000).select(col("id").alias("page_id"), url.alias("url"))
    actual = classify_urls(
        pages_df, pages_df.filter("page_id % 10 = 0"), (), bits_per_url
    ).collect()
    assert len(actual) == 30_000
    assert all(
        row.listed == (row.page_id <= 10_000 or row.page_id % 10 == 0) for row in actual
    )
    assert all(row.listed == (row.verdict == "block") for row in actual)
    false_positive_flags = [row.possible_hit for row in actual if not row.listed]
    assert least <= sum(false_positive_flags) / len(false_positive_flags) <= most


def test_empty_input_or_empty_blocklist(pages):
    assert classify_urls(pages([]), pages(LISTED_URLS), RULES).collect() == []
    assert {
        row.verdict for row in classify_urls(pages(LISTED_URLS), pages([])).collect()
    } == {"allow"}
