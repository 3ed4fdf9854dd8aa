"""Loading a landing folder and clearing what was loaded.

A landing folder holds one file per fetched document. Loaded files (status ok
or empty) have done their work; faulty ones stay for another try. Rows are
stored before a file is released, and storing a file again changes nothing, so
a run that stops halfway is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.documents import BOARDS, DONE_STATUSES, FEEDS, HISTORY, classify
from marketlake.plans.audit import land_documents
from marketlake.plans.feeds import quote_rows
from marketlake.session import run_folder
from marketlake.sinks.files import staged
from marketlake.sources.fetch import complete_days, fetch_pages, http_get
from marketlake.sources.files import list_files, scan_documents
from marketlake.streaming.documents import DocumentStore
from marketlake.streaming.feeds import BoardSnapshotStore


def load_landed_files(spark: SparkSession, folder: str, root: str, release: Callable[[str], None]) -> DataFrame:
    """Load every feed file in ``folder`` into the feed tables under ``root`` and release the loaded ones.

    ``release`` is called on the driver with the path of each file whose rows
    are stored and which has not changed since it was read; the caller decides
    whether it deletes or archives the file. Files that arrive or change during
    the run are left to the next one. Returns a row per file found:
    ``feed, file_name, load_date, size_bytes, status, is_removed``.
    """
    # The many small files are read once; all further steps see the same copies.
    documents = staged(scan_documents(spark, folder, recursive=False), run_folder(spark, "landing-documents"))
    outcomes = []
    for name, feed in FEEDS.items():
        own = documents.where(F.col("file_name").startswith(f"{name}_"))
        store = BoardSnapshotStore(spark, f"{root}/{name}") if feed is BOARDS else DocumentStore(spark, feed, f"{root}/{name}")
        store.apply(own)
        outcomes.append(classify(own, feed).select(F.lit(name).alias("feed"), "file_name", "load_date", "size_bytes", "status",
                                                   F.col("status").isin(*DONE_STATUSES).alias("is_removed"), "fetched_at"))
    report = staged(outcomes[0].unionByName(outcomes[1]).unionByName(outcomes[2]), run_folder(spark, "landing-report"))
    # A loaded file has bytes, so those without need not be looked up again.
    present = list_files(spark, folder, recursive=False, empty=False)
    for row in staged(present.join(report.where("is_removed"), ["file_name", "fetched_at", "size_bytes"], "left_semi").select(
            "path"), run_folder(spark, "landing-loaded")).toLocalIterator():
        release(row["path"])
    return report.drop("fetched_at")


def land_all_pages(requests: DataFrame, root: str, fetch: Callable[[str], str] = http_get, page_rows: int = 100,
                   retries: int = 2, delay_s: float = 180.0) -> tuple[DataFrame, DataFrame]:
    """Fetch whole days of quote history page by page and land them under ``root``.

    Returns a row per landed day (``load_date, n_pages, n_rows, n_securities,
    last_file``), read from the landed files, and the days of which a page kept
    failing. Nothing of those is landed.
    """
    fetched = staged(fetch_pages(requests, HISTORY.block, fetch, page_rows, retries, delay_s),
                     run_folder(requests.sparkSession, "fetched-pages"))
    documents, failed = complete_days(fetched)
    pages = classify(land_documents(documents, root), HISTORY)
    first_row = F.regexp_extract("file_name", r"_(\d+)\.json$", 1).cast("bigint")
    files = pages.groupBy("load_date").agg(F.count(F.lit(1)).alias("n_pages"), F.sum("n_rows").cast("bigint").alias("n_rows"),
                                           F.max_by("file_name", first_row).alias("last_file"))
    securities = quote_rows(pages).groupBy("load_date").agg(F.countDistinct("secid").alias("n_securities"))
    return files.join(securities, "load_date", "left").select(
        "load_date", "n_pages", "n_rows", F.coalesce("n_securities", F.lit(0)).alias("n_securities"), "last_file"), failed
