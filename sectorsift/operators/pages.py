"""Selection of a representative page for each company from a URL list and a fetch log.

Each line of the list has a ``line_no``, an ``entity_id`` and a ``url``. Many lines may point to the
same platform, so each site is processed once and matched to lines with a salted join.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorsift.functions.markup import alternate_link, page_text
from sectorsift.functions.urls import origin
from sectorsift.operators.bloom import apply_bloom_filter
from sectorsift.operators.language import DUTCH, LanguageDetector
from sectorsift.operators.lookups import skew_join, salted_join
from sectorsift.operators.ranking import number_rows
from sectorsift.workspace import materialise

BATCH_SIZE = 10_000

# "OK" and "Not Modified": the HTTP statuses whose body counts as a page.
PAGE_STATUSES = (200, 304)


def assign_batches(lines: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Split the list into consecutive batches, adding zero-based ``batch_id`` and ``place``."""
    if batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, not {batch_size}")
    rank = F.col("member_no") - 1
    return number_rows(lines, "line_no").select(
        *lines.columns,
        F.floor(rank / batch_size).alias("batch_id"),
        (rank % batch_size).cast("int").alias("place"),
    )


def html_if_successful() -> Column:
    """Return a fetch's ``html`` if its ``status`` is a success, and null otherwise."""
    return F.when(F.col("status").isin(*PAGE_STATUSES), F.col("html"))


def latest_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest response per ``url``, with null ``html`` for failed fetches.

    The result has the same columns as the log and can be updated incrementally: reducing it
    together with later fetches is equivalent to reducing the whole log.
    """
    response = F.struct(
        "fetched_at", "fetch_id", "status", html_if_successful().alias("html")
    )
    latest = (
        fetches.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.max(response).alias("last"))
    )
    return latest.select(
        "last.fetch_id", "url", "last.fetched_at", "last.status", "last.html"
    )


class FetchLog:
    """A crawler's fetch log that loads page bodies on demand.

    The latest fetch per URL is resolved from the metadata columns alone. Bodies are then
    Bloom-filtered at scan time to avoid shuffling or storing the HTML of other fetches.

    Attributes:
        latest: The ``fetch_id`` and ``status`` of the latest response for every requested ``url``.
    """

    def __init__(self, fetches: DataFrame):
        self._bodies = fetches.select("fetch_id", "html").filter(
            F.col("html").isNotNull()
        )
        responses = latest_pages(fetches.withColumn("html", F.lit(None)))
        self.latest = materialise(responses.select("url", "fetch_id", "status"))

    def successes(self, df: DataFrame, url_col: str) -> DataFrame:
        """Return each URL in ``url_col`` whose latest fetch succeeded, with its ``fetch_id``."""
        successful = self.latest.filter(F.col("status").isin(*PAGE_STATUSES))
        renamed = successful.select(F.col("url").alias(url_col), "fetch_id")
        return materialise(renamed.join(df.select(url_col).distinct(), url_col))

    def bodies(self, df: DataFrame) -> DataFrame:
        """Return ``fetch_id`` and ``html`` of the fetches in ``df`` that have a body.

        The result may contain duplicates and Bloom filter false positives. Deduplicate and join on
        ``fetch_id`` to remove them, ideally after extracting the required fields from the HTML.
        """
        return apply_bloom_filter(self._bodies, df, "fetch_id")

    def with_pages(self, lines: DataFrame) -> DataFrame:
        """Add the ``html`` of each line's ``fetch_id``. ``lines`` is read several times."""
        bodies = self.bodies(lines).dropDuplicates(["fetch_id"])
        return skew_join(lines, bodies, ["fetch_id"], row_id="line_no")


def with_origin(lines: DataFrame) -> DataFrame:
    """Replace each line's ``url`` with its ``origin``."""
    return lines.withColumn("origin", origin(F.col("url"))).drop("url")


def look_up_pages(lines: DataFrame, snapshot: DataFrame, url_col: str) -> DataFrame:
    """Add ``status`` and ``html`` from a ``latest_pages`` snapshot, joining on ``url_col``."""
    responses = snapshot.select(F.col("url").alias(url_col), "status", "html")
    return skew_join(lines, responses, [url_col], row_id="line_no")


def select_site_pages(
    log: FetchLog,
    detector: LanguageDetector,
    origins: DataFrame | None = None,
    languages: Sequence[str] = DUTCH,
) -> DataFrame:
    """Select a page for every ``origin`` that has a home page, without shuffling any HTML.

    The home page is used if it is in one of ``languages``. Otherwise, its alternate link (``href``)
    for the first of ``languages`` is used, without checking that page's language.
    ``outcome`` records the result, and ``page_url`` and ``fetch_id`` identify the page, if any.

    Args:
        origins: A table whose ``origin`` column limits the sites to process.
    """
    url = F.col("url")
    html = F.col("html")
    outcome = F.col("outcome")
    if origins is None:
        origins = log.latest.filter(origin(url) == url).select(url.alias("origin"))
    home_fetches = log.successes(origins, "origin")
    text = page_text(html).alias("text")
    href = alternate_link(html, languages[0]).alias("href")
    detected = detector.detect(log.bodies(home_fetches).select("fetch_id", text, href))
    home_pages = materialise(detected.distinct().join(home_fetches, "fetch_id"))

    alternate_fetches = log.successes(
        home_pages.filter(~F.col("lang").isin(*languages)), "href"
    )
    ids_with_body = log.bodies(alternate_fetches).select("fetch_id").distinct()
    alternate_pages = alternate_fetches.join(
        ids_with_body, "fetch_id"
    ).withColumnRenamed("fetch_id", "alternate_id")
    sites = salted_join(home_pages, alternate_pages, ["href"], row_id="origin")

    def select_by_outcome(home_col: str, alternate_col: str) -> Column:
        return F.when(outcome == "home", F.col(home_col)).when(
            outcome == "alternate", F.col(alternate_col)
        )

    return sites.withColumn("outcome", _outcome(languages)).select(
        "origin",
        "outcome",
        "href",
        select_by_outcome("origin", "href").alias("page_url"),
        select_by_outcome("fetch_id", "alternate_id").alias("fetch_id"),
    )


def _outcome(languages: Collection[str]) -> Column:
    lang, href = F.col("lang"), F.col("href")
    return (
        F.when(lang.isNull(), "no_language")
        .when(lang.isin(*languages), "home")
        .when(href.isNull() | (href == ""), "no_alternate")
        .when(F.col("alternate_id").isNotNull(), "alternate")
        .otherwise("alternate_failed")
    )


def attach_site_outcomes(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Replace each line's ``url`` with its ``origin`` and join the ``select_site_pages`` output."""
    joined = salted_join(with_origin(lines), sites, ["origin"], row_id="line_no")
    fallback_outcome = F.when(F.col("origin").isNull(), "bad_url").otherwise("no_page")
    return joined.withColumn("outcome", F.coalesce("outcome", fallback_outcome))


def last_page(page_col: str, order_by: str) -> Column:
    """Aggregate to a struct of ``order_by`` and ``page_col`` from the last row that has a page."""
    return F.max(F.when(F.col(page_col).isNotNull(), F.struct(order_by, page_col)))


def propagate_last_page(
    df: DataFrame, page_col: str = "html", order_by: str = "row_no"
) -> DataFrame:
    """Set ``page_col`` on every row to the last non-null value for its batch and company.

    The added column ``source_<order_by>`` identifies the source row.
    """
    keys = ["batch_id", "entity_id"]
    rows_with_page = df.filter(F.col(page_col).isNotNull())
    last_pages = rows_with_page.groupBy(*keys).agg(
        last_page(page_col, order_by).alias("last")
    )
    source = F.col("last")[order_by].alias(f"source_{order_by}")
    page_lookup = last_pages.select(
        *keys, F.col("last")[page_col].alias(page_col), source
    )
    return skew_join(df.drop(page_col), page_lookup, keys, row_id=order_by)


def coverage(
    df: DataFrame, group_cols: Sequence[str], page_col: str = "html"
) -> DataFrame:
    """Compute ``n_rows``, ``n_pages`` and the coverage percentage ``scraped_pct`` per group."""
    n_rows, n_pages = F.count("*"), F.count(page_col)
    return df.groupBy(*group_cols).agg(
        n_rows.alias("n_rows"),
        n_pages.alias("n_pages"),
        F.try_divide(100 * n_pages, n_rows).alias("scraped_pct"),
    )
