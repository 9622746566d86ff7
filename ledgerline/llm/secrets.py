"""Secrets in text, told apart from published examples by how many owners use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.columns import bound, free_name
from ledgerline.llm.storage import stored

# Kind: pattern, group that holds the secret, fewest characters of it.
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
# A run too short to count can hold no other match of the same kind, so these find the same secrets quicker.
QUICK = {"access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}

# Keys that stand alone, without a word that names them, hold capitals and digits, which long words and names in code seldom do.
BARE = "bare"
BARE_PATTERN = (r"[A-Za-z0-9_]{20,}", 0, 20)

# A value in use by so many owners is a copied example, not somebody's credential.
EXAMPLE_OWNERS = 3


def spans_of(text: Column, kind: str) -> Column:
    """Leftmost matches of a kind, none overlapping: (start, rank, kind, end, value), in code points.

    The pieces between the matches give the places, since SQL returns only the matched strings.
    """
    pattern, group, least = PATTERNS.get(kind, BARE_PATTERN)
    pattern = QUICK.get(kind, pattern)
    rank = [*PATTERNS, BARE].index(kind)
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")

    def located(matches: Column) -> Column:
        def place(gaps: Column) -> Column:
            lengths = F.zip_with(gaps, matches, lambda g, m: F.length(g) + F.coalesce(F.length(m), F.lit(0)))
            # Running totals behind a leading 0; the text after the last match has no end of its own.
            sums = F.aggregate(lengths, F.array(F.lit(0)), lambda found, n: F.concat(found, F.array(F.element_at(found, -1) + n)))
            return F.zip_with(
                matches,
                F.slice(sums, 2, F.size(matches)),
                lambda m, end: F.struct(
                    (end - F.length(m)).alias("start"),
                    F.lit(rank).alias("rank"),
                    F.lit(kind).alias("kind"),
                    end.alias("end"),
                    (F.regexp_extract(m, pattern, group) if group else m).alias("value"),
                ),
            )

        return F.when(F.size(matches) == 0, none).otherwise(bound(F.split(text, pattern, -1), place))

    found = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)
    return F.filter(found, lambda s: F.length(s.value) >= least)


def all_spans(text: Column) -> Column:
    """Spans of every kind by start and then kind; bare keys only where no other span lies."""

    def with_bare(base: Column) -> Column:
        def alone(s: Column) -> Column:
            return s.value.rlike("[A-Z]") & s.value.rlike("[0-9]") & ~F.exists(base, lambda b: (b.start < s.end) & (s.start < b.end))

        return F.array_sort(F.concat(base, F.filter(spans_of(text, BARE), alone)))

    return bound(F.concat(*[spans_of(text, kind) for kind in PATTERNS]), with_bare)


def secret_spans(docs: DataFrame, repository: Column, owner: Column, columns: list[str]) -> DataFrame:
    """Find secrets in every text and count, over the whole corpus, who uses each value.

    Returns ``columns`` of the documents with ``secrets``: an array of (start, rank, kind, end, value,
    repositories, owners, example), by start and then kind. ``example`` says that at least EXAMPLE_OWNERS owners
    use the value, as with keys copied from manuals; the others belong to few and look live. Null owners or repositories
    are not counted. Null texts have no secrets. Hashes of values are counted by owner before
    they are counted in all, so a value that stands everywhere costs no more than others.

    Bare keys, which nothing but their look gives away, are reported only if their owners are too few for an example:
    names and sample keys that stand in many places are left out.
    """
    names: list[str] = []
    for stem in ("_row", "_repository", "_owner", "_spans", "_span", "_hash", "_n_repositories", "_n_owners"):
        names.append(free_name(docs, stem, names))
    row, repo, own, spans, span, value, n_repos, n_owners = names
    text = F.coalesce(F.col("text"), F.lit(""))
    found = stored(
        docs.select(
            F.monotonically_increasing_id().alias(row),
            *columns,
            repository.alias(repo),
            owner.alias(own),
            all_spans(text).alias(spans),
        )
    )
    each = found.select(row, repo, own, F.explode(spans).alias(span)).withColumn(value, F.xxhash64(f"{span}.value"))

    def users(column: str, name: str) -> DataFrame:
        distinct = each.select(value, column).filter(F.col(column).isNotNull()).distinct()
        return distinct.groupBy(value).agg(F.count(F.lit(1)).alias(name))

    counted = users(repo, n_repos).join(users(own, n_owners), value, "full")
    judged = (
        each.select(row, span, value)
        .join(counted, value, "left")
        .groupBy(row)
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        f"{span}.*",
                        F.coalesce(n_repos, F.lit(0)).alias("repositories"),
                        F.coalesce(n_owners, F.lit(0)).alias("owners"),
                        (F.coalesce(n_owners, F.lit(0)) >= EXAMPLE_OWNERS).alias("example"),
                    )
                )
            ).alias("secrets")
        )
    )
    return (
        found.select(row, *columns)
        .join(judged, row, "left")
        .withColumn("secrets", F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType)))
        .withColumn("secrets", F.filter("secrets", lambda s: (s.kind != BARE) | ~s.example))
        .select(*columns, "secrets")
    )


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document. Each document is a repository of its own, and its source the owner."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    found = secret_spans(docs, F.col("doc_id"), F.col("source"), ["doc_id"])

    def places(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(test) -> Column:
        return F.size(F.filter("secrets", test)).cast("bigint")

    def of_kind(kind: str) -> Column:
        return count(lambda s: s.kind == kind)

    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(places(F.filter("secrets", lambda s: s.kind != BARE)), 256).alias("base_sha256"),
        places("secrets").alias("spans"),
        count(lambda s: s.example).alias("n_examples"),
        count(lambda s: ~s.example).alias("n_live"),
    )
