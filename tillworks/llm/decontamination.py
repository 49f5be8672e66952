"""Finding benchmark items in documents, even with other numbers, names or units.

Both sides become templates, whose windows are hashed and joined. The windows that match at one
shift between item and document form an alignment, and so do those at neighbouring shifts together,
which bridges added and missing words. An alignment counts if it is long enough and fills the item's
slots consistently: what the item repeats, the document repeats, and different names stay different.
Only built-in column functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    lower,
    max_by,
    min_by,
    octet_length,
    posexplode,
    sequence,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tillworks.llm.corpus import join_by_id
from tillworks.llm.templates import NAME, is_slot, template_variants, build_template
from tillworks.scaling.joins import skew_join
from tillworks.sources.scratch import materialize

WINDOW = 8
SHORT_WINDOW = 4
MIN_TOKENS = 13
MIN_ITEM_SHARE = 0.8
MIN_CONSISTENCY = 0.9

# A window with fewer plain words would match any table or list of names, so it keeps its values.
MIN_PLAIN_WORDS = 3

MAX_BROADCAST_BYTES = 128 << 20
BYTES_PER_WINDOW = 256

# One reading of a document with one form of an item.
_PAIR_KEY = ("doc_id", "version", "merged", "item_id", "form", "item_tokens")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_tokens: int = MIN_TOKENS,
    min_item_share: float = MIN_ITEM_SHARE,
    min_consistency: float = MIN_CONSISTENCY,
) -> DataFrame:
    """One row per document and item of `benchmark` (item_id, text) that it contains.

    An alignment counts if it covers `min_tokens` tokens or `min_item_share` of the item, and at
    least `min_consistency` of its slots agree with the others. The longest one gives
    (doc_id, item_id, matched_tokens, coverage, consistency, changed_slots, first_token).

    Letter case, punctuation and spacing do not hide an item, nor do values with another number of
    words, which then count as one token. Parts of an item add up where added or missing words move
    one from the next by at most half the item's length. Items so short that losing a part smaller
    than `window` could hide them are also sought with windows of SHORT_WINDOW tokens. Items shorter
    than that say too little and match nothing, as do null and empty texts. Rows that share an id,
    null included, are each searched and reported as one. Other columns are ignored.
    """
    forms = materialize(_item_case_variants(benchmark))
    short = min(SHORT_WINDOW, window)
    needed = (col("width") == window) | (col("item_tokens") < min_tokens + window - 1)
    hits = _join_windows(
        docs, _explode_windows(forms, sorted({short, window})).filter(needed)
    )

    alignments = _score_alignments(_build_alignments(_merge_windows(hits)))
    long_enough = (col("matched_tokens") >= min_tokens) | (
        col("coverage") >= min_item_share
    )
    facts = struct(
        "matched_tokens", "coverage", "consistency", "changed_slots", "first_token"
    )
    merit = struct("matched_tokens", -col("changed_slots"), -col("first_token"), facts)
    return (
        alignments.filter(long_enough & (col("consistency") >= min_consistency))
        .groupBy("doc_id", "item_id")
        .agg(max_by(facts, merit).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **limits: float
) -> DataFrame:
    """One row per distinct doc_id: whether it is `contaminated`, by `n_items`, and the evidence.

    `item_id`, `matched_tokens`, `coverage` and `changed_slots` describe the item that is best
    covered, the lowest on a tie. For a clean document they are null and 0. `limits` and odd rows
    are as in `find_benchmark_items`.
    """
    evidence = struct("item_id", "matched_tokens", "coverage", "changed_slots")
    best = min_by(evidence, struct(-col("coverage"), "item_id"))
    found = (
        find_benchmark_items(docs, benchmark, **limits)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), best.alias("best"))
    )
    return (
        skew_join(docs.select("doc_id").distinct(), found, ["doc_id"], "left")
        .select(
            "doc_id", isnotnull("n_items").alias("contaminated"), "n_items", "best.*"
        )
        .fillna(0, ["n_items", "matched_tokens", "coverage", "changed_slots"])
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **limits: float
) -> DataFrame:
    """The rows of `docs`, unchanged, whose doc_id `find_benchmark_items` does not report."""
    found = find_benchmark_items(docs, benchmark, **limits)
    return join_by_id(docs, found.select("doc_id").distinct(), "left_anti")


def _item_case_variants(benchmark: DataFrame) -> DataFrame:
    """The distinct readings of each item: as written, and as copies in another case would read."""
    spellings = array("text", lower("text"), upper("text"), initcap("text"))
    # In title case most words pass for names, and merging those would leave nothing of the item.
    telling = isnull("origins") | (col("spelling") < F.size(spellings) - 1)
    return (
        benchmark.select("item_id", posexplode(spellings).alias("spelling", "text"))
        .select("*", inline(template_variants(build_template(col("text")))))
        .filter(telling)
        .select("item_id", "words", "codes")
        .distinct()
        .withColumns(
            {"form": xxhash64("words", "codes"), "item_tokens": F.size("words")}
        )
        .filter(col("item_tokens") >= SHORT_WINDOW)
    )


def _explode_windows(templates: DataFrame, widths: list[int]) -> DataFrame:
    """One row per window of each template, with its `start`, its `width` and its hash `key`."""
    last = F.size("words") - col("width")
    codes = [get("window_codes", step) for step in range(max(widths))]
    telling = (
        sum(when(~is_slot(code), 1).otherwise(0) for code in codes) >= MIN_PLAIN_WORDS
    )
    # Hashing slices, not single tokens, keeps the generated method small enough to be compiled.
    key = when(telling, xxhash64("window_codes")).otherwise(
        xxhash64(_slice_window("words"))
    )
    return (
        templates.withColumn("width", explode(lit(widths)))
        .withColumn("start", explode(when(last >= 0, sequence(lit(0), last))))
        .withColumn("window_codes", _slice_window("codes"))
        # A key that cannot be null is not computed a second time to filter the join's input.
        .withColumn("key", coalesce(key, lit(0)))
        .drop("window_codes")
    )


def _slice_window(name: str) -> Column:
    return F.slice(name, col("start") + 1, col("width"))


def _join_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join the windows of documents and items, and pair their tokens."""
    wanted = materialize(
        item_windows.select(
            *("key", "item_id", "form", "item_tokens"),
            sequence("start", col("start") + col("width") - 1).alias("place"),
            _slice_window("codes").alias("code"),
            _slice_window("words").alias("expected"),
        )
    )
    row_bytes = octet_length(concat_ws("", "item_id", "expected")) + BYTES_PER_WINDOW
    size, widths = wanted.agg(F.sum(row_bytes), collect_set(F.size("place"))).first()

    templates = docs.select("doc_id", "text", xxhash64("text").alias("version")).select(
        "doc_id", "version", inline(template_variants(build_template(col("text"))))
    )
    windows = _explode_windows(templates, sorted(widths) or [WINDOW])
    seen = {
        "found": _slice_window("words"),
        "merged": isnotnull("origins"),
        "first_token": coalesce(get("origins", "start"), "start"),
    }
    # A broadcast join streams, so the words of a window are copied out only if it matches.
    if (size or 0) <= MAX_BROADCAST_BYTES:
        hits = windows.join(broadcast(wanted), "key").withColumns(seen)
    else:
        hits = (
            windows.withColumns(seen)
            .drop("words", "codes", "origins")
            .join(wanted, "key")
        )
    return hits.select(
        *_PAIR_KEY,
        "first_token",
        (col("start") - col("place")[0]).alias("shift"),
        arrays_zip("place", "code", "expected", "found").alias("tokens"),
    )


def _merge_windows(hits: DataFrame) -> DataFrame:
    """Merge the windows at each shift. `places` are in the item, `positions` in the document."""
    token = col("token")
    return (
        hits.withColumn("token", explode("tokens"))
        .groupBy(*_PAIR_KEY, "shift")
        .agg(
            F.min("first_token").alias("first_token"),
            collect_set(token["place"]).alias("places"),
            collect_set(when(is_slot(token["code"]), token)).alias("slots"),
        )
        .withColumn(
            "positions", transform("places", lambda place: place + col("shift"))
        )
    )


def _build_alignments(stretches: DataFrame) -> DataFrame:
    """The alignments: each stretch alone, and each chain of stretches at neighbouring shifts.

    Copies in a row lie an item's length apart, so more than half of that begins a new chain. A
    stretch also stands alone so that a conflicting neighbour cannot hide it.
    """

    def united(name: str) -> Column:
        return array_distinct(flatten(collect_list(name)))

    by_shift = Window.partitionBy(*_PAIR_KEY).orderBy("shift")
    apart = col("shift") - lag("shift").over(by_shift) > col("item_tokens") / 2
    return (
        stretches.withColumn("apart", apart)
        .withColumn("chain", count_if("apart").over(by_shift))
        .withColumn("only_shift", explode(array("shift", lit(None))))
        .groupBy(*_PAIR_KEY, "chain", "only_shift")
        .agg(
            # A phrase that only one side repeats counts once.
            least(F.size(united("places")), F.size(united("positions"))).alias(
                "matched_tokens"
            ),
            F.min("first_token").alias("first_token"),
            united("slots").alias("slots"),
        )
    )


def _score_alignments(alignments: DataFrame) -> DataFrame:
    """Add the `coverage`, `consistency` and `changed_slots` of each alignment."""

    def distinct(slots: Column, *fields: str) -> Column:
        values = transform(
            slots, lambda slot: xxhash64(*(slot[name] for name in fields))
        )
        return F.size(array_distinct(values))

    def trimmed(slot: Column) -> Column:
        """A run at an end of the item may take in words from outside, as in "Question: Bob"."""

        def is_its_value(other: Column) -> Column:
            found = slot["found"]
            value = other["found"]
            space = lit(" ")
            is_first = slot["place"] == 0
            is_last = slot["place"] == col("item_tokens") - 1
            return (other["expected"] == slot["expected"]) & (
                is_first & found.endswith(concat(space, value))
                | is_last & found.startswith(concat(value, space))
            )

        value = array_max(F.filter(slots, is_its_value)["found"])
        return slot.withField("found", coalesce(value, slot["found"]))

    slots = col("slots")
    names = F.filter(slots, lambda slot: slot["code"] == NAME)
    split_values = distinct(slots, "expected", "found") - distinct(slots, "expected")
    merged_names = distinct(names, "expected", "found") - distinct(names, "found")
    conflicts = split_values + merged_names
    changed = F.filter(slots, lambda slot: slot["expected"] != slot["found"])
    return alignments.withColumn("slots", transform(slots, trimmed)).withColumns(
        {
            "coverage": col("matched_tokens") / col("item_tokens"),
            "consistency": 1 - conflicts / greatest(F.size(slots), lit(1)),
            "changed_slots": F.size(changed),
        }
    )
