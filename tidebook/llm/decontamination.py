"""Finding benchmark items in a corpus, also where their numbers, names and units have been changed.

Texts are reduced to templates, in which each number, name and unit is a typed slot, and joined on the hashes of their
template windows. Windows that line a document up with an item at one offset form an alignment. It counts only if it
fills the slots consistently, as a re-parameterised question does and a chance likeness does not.

Everything here is a built-in Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.documents import document_key, select_id_and_text, unique_column_name
from tidebook.operators.joins import lookup
from tidebook.sources.scratch import materialize

# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and the Han ideographs.
UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
# A word, a number with its separators, one character of an unspaced script, or a currency, percent or degree sign.
TOKEN_PATTERN = rf"(?:[A-Za-z]++|[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]])++|[0-9]++(?:[.,][0-9]++)*+|[\p{{L}}\p{{Sc}}%°]"
SENTENCE_END_PATTERN = r"[\n\r。？！]|[.?!:]\s"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split()

# Units of length, mass, volume, time and currency. Spelled-out units also match in the plural.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro degree""".split()
UNITS = [
    *UNIT_NAMES,
    *(f"{name}s" for name in UNIT_NAMES),
    *"inch inches foot feet mm cm m km ft mi mg g kg oz lb lbs ml l sec min h hr hrs mph kph percent".split(),
    *"% ° $ € £ ¥ usd eur gbp".split(),
]

# Words that often start a sentence and are not treated as names when capitalised.
SENTENCE_OPENERS = """
    a an the this that these those there he she it they we you his her its their each every all some
    how what when where which who why if in on at for from of to with by after before then and but or so as
    is are was were do does did can will calculate compute determine find given let solve suppose""".split()

# Templates encode a slot as its type and any other token as its hash.
NUMBER, NAME, UNIT = range(3)
# The bitmap filter for a benchmark too large to broadcast has at most `2**BITMAP_FILTER_BITS` 64-bit words.
BITMAP_FILTER_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Settings for deciding whether a document contains a benchmark item."""

    window: int = 8
    # A window with fewer literal (non-slot) tokens is too generic as a template and must match verbatim.
    min_literals: int = 3
    # An item is leaked if at least `min_tokens` of its tokens match, or at least a `min_share` fraction of them.
    min_tokens: int = 13
    min_share: float = 0.8
    # A shorter item could be a common phrase, so it must match a whole sentence or line verbatim.
    min_item_tokens: int = 5
    # A window in over this many times as many items as an item's rarest window is a stem (e.g. exam instructions).
    stem_ratio: int = 16
    # Above this many benchmark windows, use a shuffle join instead of a broadcast join.
    max_broadcast_windows: int = 2_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it contains.

    The columns are the document's `key` and `doc_id`, `item_id`, `matched_tokens`, `coverage` of the item, and
    `is_reparameterised`. Case, punctuation and whitespace are ignored. An item shorter than the window must match in
    full. A stem (shared boilerplate) counts towards a match, but is not a leak by itself unless it covers `min_share`
    of the item. Texts with no tokens never match, duplicate rows count once, and items that share an id are matched
    separately.
    """
    items = materialize(
        benchmark.select("item_id", _tokenize().alias("tokens")).distinct()
    )
    item_windows = materialize(
        _flag_distinctive_windows(_build_item_windows(items, config), config)
    )
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    doc_tokens = select_id_and_text(docs).select(
        document_key().alias("key"), "doc_id", _tokenize().alias("tokens")
    )
    templates = doc_tokens.withColumn("template", _to_template(F.lit(True)))
    with_widths = templates.withColumn(
        "width", F.explode(F.lit(sorted(counts_by_width) or [config.window]))
    )
    doc_windows = _build_windows(with_widths, config).select(
        "key", "doc_id", F.col("start").alias("found_at"), "window_hash", "words"
    )
    hits = _join_windows(
        doc_windows,
        item_windows,
        sum(counts_by_width.values()) <= config.max_broadcast_windows,
    ).selectExpr(
        "key",
        "doc_id",
        "item",
        "found_at - start AS offset",
        "has_names",
        """named_struct(
            'covers', sequence(start, start + width - 1),
            'bindings', transform(slots, s -> named_struct('kind', s.kind, 'old', s.value, 'new', lower(words[s.at])))
        ) AS hit""",
    )
    alignments = hits.groupBy("key", "doc_id", "item", "offset", "has_names").agg(
        F.collect_set("hit").alias("hits")
    )
    matches = (
        _filter_consistent_alignments(alignments)
        .groupBy("key", "doc_id", "item")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("covers")))).alias(
                "matched_tokens"
            ),
            F.bool_or("is_reparameterised").alias("is_reparameterised"),
        )
        .withColumn("coverage", F.expr("matched_tokens / item.n_tokens"))
    )
    is_leak = (F.col("matched_tokens") >= config.min_tokens) | (
        F.col("coverage") >= config.min_share
    )
    leaks = matches.filter(is_leak).select(
        "key",
        "doc_id",
        "item.item_id",
        "matched_tokens",
        "coverage",
        "is_reparameterised",
    )
    short_items = items.filter(F.size("tokens").between(1, config.min_item_tokens - 1))
    return (
        leaks
        if short_items.isEmpty()
        else leaks.unionByName(_match_short_items(docs, short_items, config))
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, matched `item_ids`, maximum `coverage` and `is_reparameterised` for each row."""
    leaks = find_leaks(docs, benchmark, config)
    summary = leaks.groupBy("key").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.bool_or("is_reparameterised").alias("is_reparameterised"),
    )
    return lookup(
        select_id_and_text(docs).select("doc_id", document_key().alias("key")),
        summary,
        "key",
    ).selectExpr(
        "doc_id",
        "coverage IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(coverage, 0D) AS coverage",
        "coalesce(is_reparameterised, false) AS is_reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that contain any `benchmark` item."""
    join_key = unique_column_name(docs, "key")
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, config)
        .select(F.col("key").alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TOKEN_PATTERN), 0)


def _to_template(has_names: Column) -> Column:
    """Encode `tokens` as a template. Names start with an uppercase then a lowercase letter, which excludes all caps."""

    def encode_token(token: Column, lowered: Column) -> Column:
        is_name = (
            (token != lowered)
            & has_names
            & ~lowered.isin(SENTENCE_OPENERS)
            & token.rlike(r"^\p{Lu}\p{Ll}")
        )
        return (
            F.when(
                ((lowered >= "0") & (lowered < ":")) | lowered.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(lowered.isin(UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(F.xxhash64(lowered))
        )

    return F.zip_with(
        "tokens", F.transform("tokens", lambda token: F.lower(token)), encode_token
    )


def _build_windows(templates: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode templates into sliding windows of `width` tokens, with `start`, `words` and join key `window_hash`."""
    start, width = F.col("start"), F.col("width")
    last_start = F.size("template") - width
    n_literals = sum(
        F.when(
            (width > offset) & ~F.get("template", start + offset).between(NUMBER, UNIT),
            1,
        ).otherwise(0)
        for offset in range(config.window)
    )
    words = F.slice("tokens", start + 1, width)
    window_hash = F.when(
        n_literals >= config.min_literals,
        F.xxhash64(F.slice("template", start + 1, width)),
    )
    return templates.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    ).withColumns(
        {
            "words": words,
            "window_hash": window_hash.otherwise(
                F.xxhash64(F.lower(F.array_join(words, " ")))
            ),
        }
    )


def _build_item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's windows twice: with names as slots, and as literals to match copies that lost their casing."""
    templates = (
        items.filter(F.size("tokens") >= config.min_item_tokens)
        .withColumn("has_names", F.explode(F.lit([True, False])))
        .withColumn("template", _to_template(F.col("has_names")))
        .withColumn("width", F.least(F.size("tokens"), F.lit(config.window)))
    )
    return _build_windows(templates, config).selectExpr(
        "named_struct('item_id', item_id, 'version', xxhash64(tokens), 'n_tokens', size(tokens)) AS item",
        "has_names",
        "start",
        "width",
        "window_hash",
        f"""filter(
            transform(words, (word, n) -> named_struct('at', n, 'kind', template[start + n], 'value', lower(word))),
            slot -> slot.kind IN ({NUMBER}, {NAME}, {UNIT})
        ) AS slots""",
    )


def _flag_distinctive_windows(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Flag distinctive windows as `is_telling`, such that a document containing an item matches at least one of them.

    An item's most frequent windows stay unflagged as long as their combined coverage cannot count as a leak. Coverage
    is overestimated: a window adds one token if the preceding window was already counted, and its full width otherwise.
    """
    item_counts = windows.groupBy("window_hash").agg(
        F.count_distinct("item").alias("sharers")
    )
    positions = (
        windows.join(item_counts, "window_hash")
        .groupBy("item", "start", "width")
        .agg(F.max("sharers").alias("n"))
    )
    by_item = Window.partitionBy("item")
    frequency = F.col("n")
    gain = F.when(
        F.lag(frequency).over(by_item.orderBy("start")) >= frequency, 1
    ).otherwise(F.col("width"))
    n_covered = F.sum("gain").over(by_item.orderBy(F.desc("n"), "start"))
    is_stem = frequency > config.stem_ratio * F.min(frequency).over(by_item)
    could_leak = (n_covered / F.col("item.n_tokens") >= config.min_share) | (
        n_covered >= config.min_tokens
    ) & ~is_stem
    flags = positions.withColumn("gain", gain).select(
        "item", "start", ((frequency == 1) | could_leak).alias("is_telling")
    )
    return windows.join(flags, ["item", "start"])


def _join_windows(found: DataFrame, windows: DataFrame, are_few: bool) -> DataFrame:
    """Join document windows (`found`) to item `windows` on their hash, broadcasting the item side if `are_few`.

    Non-distinctive windows are joined only for document-item pairs that already match on a distinctive window. This
    limits fan-out: a stem shared by a thousand items produces one row per document that contains it, not a thousand.
    """
    maybe_broadcast, found = (
        (F.broadcast, found)
        if are_few
        else (lambda df: df, _prefilter_with_bitmap(found, windows))
    )
    distinctive = windows.filter("is_telling")
    common = windows.filter("NOT is_telling")
    if common.isEmpty():
        return found.join(maybe_broadcast(windows), "window_hash")
    found = materialize(
        found.join(
            maybe_broadcast(windows.select("window_hash").distinct()),
            "window_hash",
            "left_semi",
        )
    )
    distinctive_hits = found.join(maybe_broadcast(distinctive), "window_hash")
    candidates = distinctive_hits.select("key", "item").distinct()
    return distinctive_hits.unionByName(
        candidates.join(maybe_broadcast(common), "item").join(
            found, ["key", "window_hash"]
        )
    )


def _match_short_items(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find leaks of items too short for window matching by comparing them with whole sentences and lines."""
    phrase = F.lower(F.array_join("tokens", " ")).alias("phrase")
    segments = F.explode(
        F.array_union(F.split("text", SENTENCE_END_PATTERN), F.split("text", "\n"))
    ).alias("text")
    sentences = (
        select_id_and_text(docs)
        .withColumn("key", document_key())
        .select("key", "doc_id", segments)
    )
    short_sentences = sentences.withColumn("tokens", _tokenize()).filter(
        F.size("tokens").between(1, config.min_item_tokens - 1)
    )
    item_phrases = items.select(
        "item_id", F.size("tokens").alias("matched_tokens"), phrase
    )
    leaks = (
        short_sentences.select("key", "doc_id", phrase)
        .join(item_phrases, "phrase")
        .distinct()
        .drop("phrase")
    )
    return leaks.withColumns(
        {"coverage": F.lit(1.0), "is_reparameterised": F.lit(False)}
    )


def _prefilter_with_bitmap(found: DataFrame, windows: DataFrame) -> DataFrame:
    """Filter document windows (`found`) with a bitmap of benchmark hashes, so few non-matching rows are shuffled."""
    word_idx = F.shiftrightunsigned("window_hash", 64 - BITMAP_FILTER_BITS)
    bit_mask = F.expr("shiftleft(1L, int(window_hash & 63))")
    bitmap = windows.groupBy(word_idx.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    is_set = (word_idx == F.col("sieve_word")) & (
        F.col("sieve_bits").bitwiseAND(bit_mask) != 0
    )
    return found.join(F.broadcast(bitmap), is_set, "left_semi")


def _filter_consistent_alignments(alignments: DataFrame) -> DataFrame:
    """Check each alignment's slot bindings and add `covers`, the item token positions that it matches.

    An alignment is consistent if equal item values map to equal document values and distinct names stay distinct. For
    an inconsistent alignment, only the windows that match verbatim are counted.
    """
    bindings = F.col("bindings")
    name_bindings = F.filter(bindings, lambda binding: binding.kind == NAME)
    is_consistent = (F.size(F.array_distinct(bindings.old)) == F.size(bindings)) & (
        F.size(F.array_distinct(name_bindings.new)) == F.size(name_bindings)
    )

    def has_substitution(slot_bindings: Column) -> Column:
        return F.exists(slot_bindings, lambda binding: binding.old != binding.new)

    valid_hits = F.filter(
        "hits", lambda hit: F.col("is_consistent") | ~has_substitution(hit.bindings)
    )
    return (
        alignments.withColumn("bindings", F.array_distinct(F.flatten("hits.bindings")))
        .withColumn("is_consistent", is_consistent)
        .withColumn(
            "covers", F.array_sort(F.array_distinct(F.flatten(valid_hits.covers)))
        )
        .withColumn(
            "is_reparameterised", F.col("is_consistent") & has_substitution(bindings)
        )
    )
