"""Rule-based quality filter whose cutoffs follow each language and source.

Fixed cutoffs suit one kind of text and spoil another.  Here every language and
source keeps a quantile sketch of each measure; sketches merge, so the cutoffs of
small groups lean on those of their language and of the whole corpus, the more
the fewer documents they have.  A document fails when
a measure lies far outside the usual range of its own group.  Each end of that
range follows from the median and the quartile on its other side, so poor texts
do not widen the cutoff meant for them while they are fewer than half of a group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.tables import written

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Measure, how it follows from the counts, and how far it may always lie from the median of its group.
MEASURES = (
    ("word_length", "word_chars / n_words", 2.0),
    ("symbol_share", "n_symbols / word_chars", 0.05),
    ("dup_lines_per_word", "n_dup_lines / n_words", 0.02),
    ("repeat_share", "n_repeat_words / n_words", 0.45),
)
# Smallest group that is judged by its own quantiles alone; the cutoffs of a smaller one count in proportion to its documents.
LEAST_GROUP = 200
# Cutoffs lie this many times the distance between the median and the opposite quartile beyond the median.
SPREAD = 6.0


def count_features(text: str) -> tuple[int, int, int, int, int]:
    """The counts named in ``COUNTS`` for one whole text; words are split at ASCII white space."""
    data = text.encode()
    words = data.split()
    n_words = len(words)
    chars = len(text) - (len(data) - len(data.translate(None, WHITE_SPACE)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        covered = 0  # words up to here are counted
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    return n_words, chars, symbols, len(lines) - len(set(lines)), repeated


def _quantile_bounds(counts: DataFrame) -> DataFrame:
    """The usual range of every measure per ``lang`` and ``source``: columns ``<measure>_low`` and ``<measure>_high``."""
    names = [m for m, _, _ in MEASURES]
    sketch = lambda agg: [agg(F.col(m)).alias(m) for m in names]
    groups = counts.groupBy("lang", "source").agg(F.count("word_length").alias("n"), *sketch(F.kll_sketch_agg_double))
    languages = groups.groupBy("lang").agg(F.sum("n").alias("lang_n"), *sketch(F.kll_merge_agg_double))
    everything = groups.agg(*sketch(F.kll_merge_agg_double))
    by_language = groups.alias("g").join(languages.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
    both = by_language.crossJoin(F.broadcast(everything.alias("a")))  # a single row
    own = lambda n: F.least(F.col(n) / LEAST_GROUP, F.lit(1.0))

    def blended(cutoff: Callable[[Column], Column], measure: str) -> Column:
        group, language, corpus = (cutoff(F.col(f"{level}.{measure}")) for level in "gla")
        return own("n") * group + (1 - own("n")) * (own("lang_n") * language + (1 - own("lang_n")) * corpus)

    quantile = F.kll_sketch_get_quantile_double
    low, middle, high = F.lit(0.25), F.lit(0.5), F.lit(0.75)
    lowest = lambda s: quantile(s, middle) - SPREAD * (quantile(s, high) - quantile(s, middle))
    highest = lambda s: quantile(s, middle) + SPREAD * (quantile(s, middle) - quantile(s, low))
    bounds = []
    for name, _, slack in MEASURES:
        bounds += [(blended(lowest, name) - slack).alias(f"{name}_low"), (blended(highest, name) + slack).alias(f"{name}_high")]
    return both.where(F.col("n") > 0).select(F.col("g.lang").alias("group_lang"), F.col("g.source").alias("group_source"), *bounds)


def apply_quality_rules(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Per document its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than the given share of
    words in repeated three-word windows.  ``kept``: not failed, and every measure
    within the usual range of the document's language and source.

    A null or empty text has no words and fails; null languages and sources are
    groups of their own; one row comes back for each row given; other columns are
    not carried; an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_features(t) for t in batch.column(3).to_pylist()]
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["doc_id", "lang", "source", *COUNTS])

    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), F.coalesce("text", F.lit("")).alias("text")
    )
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    counts = written(rows.mapInArrow(count, schema), "quality_counts")
    some_words = F.col("n_words") > 0
    counts = counts.withColumns({name: F.when(some_words, F.expr(how)) for name, how, _ in MEASURES})
    bounds = _quantile_bounds(counts)
    same_group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    usual = F.lit(True)
    for name, _, _ in MEASURES:
        usual = usual & F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    judged = counts.join(bounds, same_group, "left").withColumn("base_failed", failed)
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))
