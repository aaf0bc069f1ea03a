"""Merkle fingerprints of texts.

A text is a tree: words (or 40 characters of longer ones) make paragraphs (lines), eight
paragraphs make a section, and the sections make the root. Each node's digest is made of those
below it. A fingerprint is the tree written as a string: the root's digest and a colon, then for
each section its digest, its paragraphs' digests and a slash; a paragraph's digest is followed by
the short hashes of its words. Equal roots mean equal texts; otherwise the sections and in them
the paragraphs whose digests differ show where an edit lies. All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SECTION_PARAGRAPHS = 8
_LAST_ID = (1 << 63) - 1


def merkle_leaves(text: Column) -> Column:
    """Hashes of the leaves of each paragraph, in order (array of arrays); a null text is an empty one."""
    pieces = lambda line: F.regexp_extract_all(line, F.lit(r"\S{1,40}\s*|\s+"), F.lit(0))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.transform(pieces(line), lambda piece: F.xxhash64(piece)))


def _digest(node: Column) -> Column:
    return F.lpad(F.lower(F.hex(node)), 16, "0")


def fingerprint(leaves: Column) -> Column:
    """The written fingerprint of a tree given by its leaves."""
    short = lambda hashes: F.array_join(F.transform(hashes, lambda h: F.substring(F.lower(F.hex(h)), -5, 5)), "")
    paragraphs = F.transform(leaves, lambda hashes: F.struct(F.xxhash64(hashes).alias("digest"), short(hashes).alias("words")))
    firsts = F.sequence(F.lit(1), F.size(leaves), F.lit(SECTION_PARAGRAPHS))

    def section(inner: Column) -> Column:
        below = F.array_join(F.transform(inner, lambda p: F.concat(F.lit("."), _digest(p["digest"]), p["words"])), "")
        return F.struct(F.xxhash64(F.transform(inner, lambda p: p["digest"])).alias("digest"), below.alias("below"))

    # Each let() keeps a level from being computed once for every use.
    let = lambda value, use: F.transform(F.array(value), use)[0]
    sections = lambda level: F.transform(firsts, lambda first: section(F.slice(level, first, SECTION_PARAGRAPHS)))
    root = lambda level: F.sha2(F.array_join(F.transform(level, lambda s: _digest(s["digest"])), "").cast("binary"), 256)
    written = lambda level: F.array_join(F.transform(level, lambda s: F.concat(_digest(s["digest"]), s["below"], F.lit("/"))), "")
    return let(let(paragraphs, sections), lambda level: F.concat(root(level), F.lit(":"), written(level)))


def _places_that_differ(one: Column, other: Column) -> Column:
    pairs = F.arrays_zip(one.alias("one"), other.alias("other"))
    marked = F.transform(pairs, lambda pair, k: F.when(~pair["one"].eqNullSafe(pair["other"]), k))
    return F.filter(marked, lambda k: k.isNotNull())


def differing_sections(one: Column, other: Column) -> Column:
    """Numbers of the sections (from 0) whose digests differ in two written fingerprints."""
    digests = lambda written: F.regexp_extract_all(written, F.lit("[:/]([0-9a-f]{16})"), F.lit(1))
    return _places_that_differ(digests(one), digests(other))


def differing_paragraphs(one: Column, other: Column) -> Column:
    """Numbers of the paragraphs (from 0) whose digests differ in two written fingerprints, to locate edits."""
    digests = lambda written: F.regexp_extract_all(written, F.lit("[.]([0-9a-f]{16})"), F.lit(1))
    return _places_that_differ(digests(one), digests(other))


def leaf_marks(leaves: Column) -> Column:
    """Distinct leaves and pairs of neighbouring leaves: words show edits in short texts, pairs tell long texts in one language apart."""
    flat = F.flatten(leaves)
    pairs = F.zip_with(flat, F.slice(flat, F.lit(2), F.size(flat)), lambda one, following: F.xxhash64(one, following))
    return F.array_distinct(F.concat(flat, F.slice(pairs, F.lit(1), F.greatest(F.size(flat) - 1, F.lit(0)))))


def likeness(one: Column, other: Column) -> Column:
    """How alike two trees are by their leaves, between 0 and 1.

    The larger of two shares: distinct marks that both have, which finds moved text, and leaves in
    the beginning and end that both have, repeats included, which also holds for repetitive text.
    """
    def shared(marks: Column) -> Column:
        most = F.greatest(F.size(marks["one"]), F.size(marks["other"]))
        return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(marks["one"], marks["other"])) / most)

    def kept_ends(flat: Column) -> Column:
        # The first place where two arrays differ; the shorter one is followed by nulls.
        same = lambda x, y: F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), F.lit(False)) - 1
        kept = same(flat["one"], flat["other"]) + same(F.reverse(flat["one"]), F.reverse(flat["other"]))
        longest = F.greatest(F.size(flat["one"]), F.size(flat["other"]))
        return F.when(longest == 0, 1.0).otherwise(F.least(F.size(flat["one"]), F.size(flat["other"]), kept) / longest)

    both = lambda kind: F.array(F.struct(kind(one).alias("one"), kind(other).alias("other")))
    return F.greatest(F.transform(both(leaf_marks), shared)[0], F.transform(both(F.flatten), kept_ends)[0])


def with_next_text(docs: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Add next_<column> for each given column: its value in the document with the next larger doc_id (after the last: the first).

    Documents are dealt by ranges of doc_id, and the first rows of each range are also sent
    to the range before, so each range finds its followers alone. Rows with equal ids follow
    each other in the order of the given columns; null ids come last.
    """
    spark = docs.sparkSession
    place = F.coalesce("doc_id", F.lit(_LAST_ID))
    ranges = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.select(F.percentile_approx(place, [k / ranges for k in range(1, ranges)] or [0.5], F.lit(20 * ranges))).first()[0] or []
    bounds = sorted(set(bounds))
    of_range = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda bound: bound < place)) if bounds else F.lit(0)
    dealt = docs.withColumns({"_place": place, "_range": of_range})
    firsts = sorted(dealt.groupBy("_range").agg(F.min("_place")).collect())
    if not firsts:
        return docs.withColumns({f"next_{column}": F.col(column) for column in columns})
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}
    guests = dealt.where(F.col("_place").isin(list(before))).withColumn("_range", F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("_place")])
    both = dealt.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
    order = Window.partitionBy("_range").orderBy("_guest", "_place", *columns)
    found = both.withColumns({f"next_{column}": F.lead(column).over(order) for column in columns})
    return found.where("not _guest").drop("_place", "_range", "_guest")


def edited_text(text: Column, following: Column) -> Column:
    """The text with its last quarter (rounded down) replaced by the first as many characters of another text, or all."""
    quarter = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - quarter), F.substring(following, F.lit(1), quarter))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and its neighbour's are."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next_text(docs, ["text"])
    trees = docs.withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
    trees = trees.withColumns({"leaves": merkle_leaves(F.col("text")), "edited_leaves": merkle_leaves(F.col("edited")), "next_leaves": merkle_leaves(F.col("next_text"))})
    return trees.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("leaves")).alias("fingerprint"),
        fingerprint(F.col("edited_leaves")).alias("edited_fingerprint"),
        likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
        likeness(F.col("leaves"), F.col("next_leaves")).alias("near_next"),
    )
