"""A globally ordered index of WARC captures, built by an external merge of sorted runs.

Each task sorts its captures as CDXJ lines and stores the run in small pages. Sampled splitters
range-partition all runs on the same boundaries, and each range is merged with a loser tree in a
separate task. Lines are unique, so even the captures of a single URL can span many ranges.
"""

from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.llm import loser_tree
from spinlake.llm.buffers import iter_chunks
from spinlake.llm.corpus import store
from spinlake.operators.joins import skew_join
from spinlake.session import shuffle_partitions

_FIELDS = (
    "record_id",
    "record_type",
    "url",
    "refers_to",
    "payload_digest",
    "payload_bytes",
    "file",
    "offset",
    "length",
)
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)
_SAMPLES_PER_RANGE = 32
_MAX_BOUNDARY_CHARS = 400
_LINES_PER_BATCH = 4096


def url_key(url: Column) -> Column:
    """Canonicalize a URL to SURT form, such as `com,example)/a?x=1`, so that URLs sort by site.

    Ignores case, scheme, credentials, `www`, default ports, a trailing slash, query parameter order
    and the fragment. A null URL is treated as empty.
    """
    normalized = F.regexp_replace(
        F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, i) for i in (1, 2, 3, 4)
    )
    sorted_query = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    base_key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
    )
    return F.concat_ws("?", base_key, F.nullif(sorted_query, F.lit("")))


def build_capture_index(captures: DataFrame, page_lines: int = 64) -> DataFrame:
    """Assign each `read_warc` row a global `position`, ordered by `url_key` and `timestamp`.

    Positions are 1-based. Ties are broken by record id, and a capture without a date sorts first
    for its URL. A merge holds one page of `page_lines` lines from each run in memory.
    """
    entry = F.struct(*_FIELDS)
    date_digits = F.regexp_replace(F.coalesce("date", F.lit("")), r"\D", "")
    line = F.concat_ws(
        " ", url_key(F.col("url")), F.rpad(date_digits, 14, "0"), F.to_json(entry)
    )
    lines = store(captures.select(line.alias("line")))
    splitters = _sample_range_boundaries(
        lines, shuffle_partitions(captures.sparkSession)
    )
    merged = store(
        lines.sortWithinPartitions("line")
        .mapInArrow(
            partial(_paginate_run, splitters, page_lines),
            "key_range int, run int, page bigint, needed_after string, lines array<string>",
        )
        .repartitionById(len(splitters) + 1, "key_range")
        .sortWithinPartitions("key_range", "needed_after", "page")
        .mapInArrow(
            partial(_merge_ranges, page_lines),
            "key_range int, place bigint, line string",
        )
    )
    # One row per shuffle partition, so the unpartitioned window is cheap.
    range_sizes = merged.groupBy("key_range").count()
    range_offset = F.sum("count").over(Window.orderBy("key_range")) - F.col("count")
    parts = F.split("line", " ", 3)
    return (
        merged.join(
            F.broadcast(range_sizes.withColumn("before", range_offset)), "key_range"
        )
        .select(
            (F.col("before") + F.col("place")).alias("position"),
            parts[0].alias("url_key"),
            parts[1].alias("timestamp"),
            F.from_json(parts[2], captures.select(*_FIELDS).schema).alias("entry"),
        )
        .select("position", "url_key", "timestamp", "entry.*")
    )


def with_capture_numbers(index: DataFrame) -> DataFrame:
    """Add the 1-based `capture_number` within each URL and the URL's total, `n_captures`."""
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    joined = skew_join(
        index, store(url_stats.filter(F.col("n_captures") > 1)), ["url_key"], "left"
    )
    return joined.select(
        *index.columns,
        (F.zeroifnull(F.col("position") - F.col("first")) + 1).alias("capture_number"),
        F.coalesce("n_captures", F.lit(1)).alias("n_captures"),
    )


def _sample_range_boundaries(lines: DataFrame, num_ranges: int) -> list[str]:
    """Pick boundaries for about `num_ranges` even ranges, sampling a few dozen lines per range."""
    sample_interval = max(lines.count() // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sample = lines.filter(F.pmod(F.xxhash64("line"), F.lit(sample_interval)) == 0)
    prefixes = sample.select(F.left("line", F.lit(_MAX_BOUNDARY_CHARS))).collect()
    return sorted(prefix for (prefix,) in prefixes)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _paginate_run(
    splitters: list[str], page_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a sorted run into pages. A partial or empty page marks the end of each key range.

    `needed_after` is the last line of the previous page, or empty for the first page of a range.
    """

    def iter_pages() -> Iterator[tuple[int, str, list[str]]]:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        for key_range, range_lines in groupby(lines, partial(bisect_right, splitters)):
            needed_after = ""
            while len(page := list(islice(range_lines, page_lines))) == page_lines:
                yield key_range, needed_after, page
                needed_after = page[-1]
            yield key_range, needed_after, page

    numbered_pages = ((number, *page) for number, page in enumerate(iter_pages()))
    for chunk in _batched(numbered_pages, max(_LINES_PER_BATCH // page_lines, 1)):
        page_numbers, key_ranges, needed_after, lines = zip(*chunk)
        yield pa.record_batch(
            {
                "key_range": pa.array(key_ranges, pa.int32()),
                "run": pa.array(
                    [TaskContext.get().partitionId()] * len(chunk), pa.int32()
                ),
                "page": pa.array(page_numbers),
                "needed_after": pa.array(needed_after),
                "lines": pa.array(lines, pa.list_(pa.string())),
            }
        )


def _merge_ranges(
    page_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        c.to_pylist() for c in iter_chunks(batches, "lines", _LINES_PER_BATCH)
    )
    for key_range, range_pages in groupby(pages, itemgetter("key_range")):
        merged = loser_tree.merge(_split_into_runs(range_pages, page_lines))
        for chunk in _batched(enumerate(merged, 1), _LINES_PER_BATCH):
            positions, lines = map(list, zip(*chunk))
            key_ranges = pa.array([key_range] * len(chunk), pa.int32())
            yield pa.record_batch(
                {"key_range": key_ranges, "place": positions, "line": lines}
            )


def _split_into_runs(pages: Iterator[dict], page_lines: int) -> list[Iterator[str]]:
    """Demultiplex a stream of pages, which arrive in merge order, into a line iterator per run."""
    run_queues: dict[int, deque] = defaultdict(deque)
    for page in pages:
        run_queues[page["run"]].append(page["lines"])
        if page["needed_after"]:
            break

    def iter_run_lines(queue: deque) -> Iterator[str]:
        while True:
            while not queue:
                next_page = next(pages)
                run_queues[next_page["run"]].append(next_page["lines"])
            lines = queue.popleft()
            yield from lines
            if len(lines) < page_lines:
                return

    return [iter_run_lines(queue) for queue in run_queues.values()]


def _batched(values: Iterable, size: int) -> Iterator[list]:
    iterator = iter(values)
    while batch := list(islice(iterator, size)):
        yield batch
