"""Find and remove personal data, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are protected entities.
A word that occurs with an entity in several different documents, and hardly
anywhere else in the corpus, reveals the entity even when that is masked.
All words of the whole document count, wherever they stand and however they are
written; they are then removed wherever they stand in a document with the entity.
Disclosure is the pointwise mutual information of word and entity as a share
of the entity's own information: 1 means that the word identifies it.  Words
at or above the threshold are removed, and entities become their kind.

Only built-in expressions are used.  Positions count code points, ends are
exclusive.  Null texts count as empty.  Equal texts count as one document, and
each row has a key of its own, so null and repeated ``doc_id`` do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import let, materialise, read_documents

#: Matches start where the last one ended or where a run of their characters starts, which keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: The share of an entity's information that a word may give.
DISCLOSURE = 0.95
TERM = r"(?<![\p{L}\p{N}])\p{L}[\p{L}'-]{2,}+"
_FOUND = "struct<pos:int,spans:array<struct<start:int,end:int,value:string>>>"


def _locate(text: Column, pattern: str | Column) -> Column:
    """All matches with their positions, from the texts of the matches and of the gaps between them."""
    def add(found: Column, x: Column) -> Column:
        start = found["pos"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        one = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("pos"), F.concat(found["spans"], F.array(one)).alias("spans")).cast(_FOUND)

    pattern = F.lit(pattern)
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = let(gaps, lambda g: F.transform(values, lambda v, i: F.struct(F.get(g, i).alias("gap"), v.alias("value"))))
    empty = F.struct(F.lit(0).alias("pos"), F.array().alias("spans")).cast(_FOUND)
    return F.when(F.rlike(text, pattern), F.aggregate(pairs, empty, add, lambda x: x["spans"])).otherwise(empty["spans"])


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda a, i: a + value(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))).between(0, 3) & (F.lpad(F.ltrim(x, F.lit("0")), 3, "0") <= "255"))
    if kind == "card":
        return F.length(digits).between(13, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _entities(text: Column, kind: str) -> Column:
    return F.filter(_locate(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))


def _marked(spans: Column | str, mark: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(mark).alias("mark")))


def find_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, ``_row``, and the entities of each kind, ``_found``."""
    text = F.coalesce("text", F.lit(""))
    found = F.struct(*[_entities(text, k).alias(k) for k in PATTERNS])
    return materialise(docs.select("*", F.monotonically_increasing_id().alias("_row"), found.alias("_found")), "entities")


def _all(found: str = "_found") -> Column:
    return F.concat(*[f"{found}.{k}" for k in PATTERNS])


def revealing_terms(found: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """(_row, _terms): the words of a row that reveal one of its entities beyond ``disclosure``.

    Repeated texts count on both sides of every ratio, but a word reveals an
    entity only if two different texts hold both.  A word that stands with a
    common entity by chance doesn't reveal it: among all documents, less than
    one such coincidence must be expected.
    """
    entities = F.array_distinct(F.transform(_all(), lambda e: F.xxhash64(e["value"])))
    plain = F.when(F.size("_found.email") > 0, F.regexp_replace("text", PATTERNS["email"], " ")).otherwise(F.col("text"))
    terms = F.array_distinct(F.regexp_extract_all(F.lower(plain), F.lit(TERM), F.lit(0)))
    some = found.where(F.size(_all()) > 0)

    def counted(keys: list[str], rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count("*").alias(name), (F.min("text") < F.max("text")).alias("several")).where("several").drop("several")

    holding = some.select(F.explode(entities).alias("entity"), F.xxhash64("text").alias("text"), terms.alias("terms"))
    held = materialise(counted(["entity"], holding, "n_entity"), "held")
    pairs = holding.join(held, "entity").select("entity", "text", F.explode("terms").alias("term"))
    pairs = materialise(counted(["entity", "term"], pairs, "both"), "pairs")
    spread = found.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = F.lit(float(found.count()))
    own = F.log2(total / F.col("n_entity"))
    mutual = F.log2(total * F.col("both") / (F.col("n_entity") * F.col("n_term")))
    telling = pairs.join(spread, "term").join(held, "entity").where(
        (own > 0) & (mutual >= disclosure * own) & (own * F.col("both") > F.log2(total))).select("entity", "term")
    rows = some.select("_row", F.explode(entities).alias("entity"), terms.alias("words"))
    rows = rows.join(telling.select("entity").distinct(), "entity", "left_semi").select("_row", "entity", F.explode("words").alias("term"))
    return rows.join(telling, ["entity", "term"]).groupBy("_row").agg(F.sort_array(F.collect_set("term")).alias("_terms"))


def with_revealing_terms(found: DataFrame) -> DataFrame:
    """``found`` with ``_terms``; only texts that hold an entity take part in the join."""
    holds = F.size(_all()) > 0
    some = found.where(holds).join(revealing_terms(found), "_row", "left")
    return some.unionByName(found.where(~holds).withColumn("_terms", F.lit(None).cast("array<string>")))


def _term_spans() -> Column:
    """Where the words of ``_terms`` stand outside entities."""
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("_terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    inside = lambda t: F.exists(_all(), lambda e: (t["start"] < e["end"]) & (t["end"] > e["start"]))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.col("_terms").isNull(), none).otherwise(F.filter(_locate(F.col("text"), pattern), lambda t: ~inside(t)))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with entities replaced by their kind and revealing terms removed; ``n_chars`` follows the text.

    Other columns may have any names; they travel inside one of their own.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    found = find_entities(docs.select("text", F.struct(F.lit(True).alias("text"), *rest).alias("_doc")))
    marks = [_marked(f"_found.{k}", f"<{k}>") for k in PATTERNS]
    rows = with_revealing_terms(found).withColumn("_spans", F.sort_array(F.concat(*marks, _marked(_term_spans(), ""))))
    kind = "struct<pos:int,out:array<string>>"

    def cut(a: Column, s: Column) -> Column:
        fresh = F.array(F.substr("text", a["pos"] + 1, s["start"] - a["pos"]), s["mark"])
        return F.struct(F.greatest(a["pos"], s["end"]).alias("pos"), F.when(s["start"] >= a["pos"], F.concat(a["out"], fresh)).otherwise(a["out"]).alias("out")).cast(kind)

    start = F.struct(F.lit(0).alias("pos"), F.array().alias("out")).cast(kind)
    clean = F.aggregate("_spans", start, cut, lambda a: F.concat(F.array_join(a["out"], ""), F.substr("text", a["pos"] + 1, F.length("text"))))
    changed = F.size("_spans") > 0
    fresh = {"text": clean, "n_chars": F.length(clean).cast("long")}
    old = {c: F.col("text") if c == "text" else F.col(f"_doc.`{c}`") for c in docs.columns}
    return rows.select(*[(F.when(changed, fresh[c]).otherwise(old[c]) if c in fresh else old[c]).alias(c) for c in docs.columns])


def _listed(kind: str, spans: Column | str) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data and revealing terms in every document."""
    found = find_entities(read_documents(spark, data_dir, "doc_id", "text"))
    base = F.concat(*[_listed(k, f"_found.{k}") for k in PATTERNS])
    return with_revealing_terms(found).select(
        "doc_id", *[F.size(f"_found.{k}").cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"), F.concat_ws(",", base, _listed("term", _term_spans())).alias("spans"))
