r"""Remove personal data and the terms that give it away.

Protected entities are the e-mail and IP addresses, card and phone numbers in
the texts.  A term gives an entity away if it mostly occurs in sentences with it: with
``N`` documents, the information that the term carries about the entity, as a
share of the entity's own information content, is::

    1 - log(documents with the term / documents with it beside the entity)
        / log(N / documents with the entity)

Texts that are nearly the same count as one document.  Terms whose share
reaches a threshold are removed wherever they occur, and entities are
generalised to their kind.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cfdiflow.llm.components import connected_components
from cfdiflow.llm.frames import keyed_text
from cfdiflow.session import stage

# The patterns find what their plain forms in the comments find.  Possessive
# repeats and a start only where a run begins keep the search linear.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[ -]?[0-9])++",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A text without this character has no match of the kind.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
TERM = r"\p{L}[\p{L}\p{N}]{2,}"

# A term is beside an entity if both are in one sentence.  No entity reaches
# across these ends, as its digits or brackets would have to go on after them.
SENTENCE_END = r"(?<=[.!?…])\s++(?![0-9().-])|(?<=[。！？])|\n[ \t\r]*+\n"
# What every IP address, card and phone number has.
FOUR_DIGITS = r"[0-9](?:[ ().-]*+[0-9]){3}"
# Documents that must show a term beside an entity; near copies count once.
LEAST_DOCUMENTS = 3
LEAST_SHARE = 0.8
# Near copies are told by the smallest hashes of their groups of three words:
# texts are compared if all hashes of a band agree, and are copies if so many
# of all hashes do.
BANDS, BAND_SIZE = 6, 4
LEAST_EQUAL = 20

MATCH_BLOCK = 100

SPANS = "array<struct<start:int,end:int,value:string>>"


def located(text: Column, pattern: Column | str) -> Column:
    """All matches of ``pattern``, leftmost first, with their code points.

    What lies between the matches gives their places, as Spark has no function
    that returns more than the first one.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    hits = F.regexp_extract_all(text, regex, F.lit(0))
    parts = F.arrays_zip(F.split(text, regex, -1).alias("gap"), hits.alias("hit"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(done: Column, part: Column) -> Column:
        at = done["at"] + F.length(part["gap"])
        end = at + F.length(part["hit"])
        span = F.array(F.struct(at.alias("start"), end.alias("end"), part["hit"].alias("value")))
        return F.when(part["hit"].isNull(), done).otherwise(F.struct(end.alias("at"), F.concat(done["found"], span).alias("found")))

    def join(done: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"].alias("value")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["found"], moved).alias("found"))

    def located_in(parts: Column) -> Column:
        # Each step copies what was found so far, so many matches are placed within blocks first.
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(parts) / MATCH_BLOCK).cast("int")),
                             lambda i: F.slice(parts, i * MATCH_BLOCK + 1, F.lit(MATCH_BLOCK)))
        placed = F.transform(blocks, lambda block: F.aggregate(block, none, step))
        return F.aggregate(placed, none, join, lambda done: done["found"])

    # An array of one element hands the parts over, so that they are made only once.
    return F.when(F.size(hits) > 0, F.get(F.transform(F.array(parts), located_in), F.lit(0)))


def _is_ip(value: Column) -> Column:
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    reverse = F.split(F.reverse(digits), "")
    doubled = F.transform(reverse, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    luhn = F.aggregate(doubled, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0
    return F.when(F.length(digits).between(16, 19), luhn).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15)


VALID = {"ip": _is_ip, "card": _is_card, "phone": _is_phone}


def with_entities(docs: DataFrame) -> DataFrame:
    """Add a column per kind to ``docs(doc_id, text)``: its entities' spans."""
    found = {}
    for kind, pattern in PATTERNS.items():
        spans = located(F.col("text"), pattern)
        found[kind] = F.when(F.contains("text", F.lit(NEEDS[kind])), spans) if kind in NEEDS else spans
    docs = docs.select("*", *[x.alias(kind) for kind, x in found.items()])

    def valid(kind: str) -> Column:
        return F.filter(kind, lambda span: VALID[kind](span["value"])) if kind in VALID else F.col(kind)

    return docs.withColumns({k: F.coalesce(valid(k), F.array().cast(SPANS)) for k in PATTERNS})


def near_copies(docs: DataFrame) -> DataFrame:
    """``digest, component`` for the texts of ``docs`` that have near copies:
    the hash of each and the smallest one of its group.  Equal texts share a
    digest; texts without near copies are left out."""
    words = docs.select(F.xxhash64("text").alias("digest"), F.split(F.lower("text"), r"[\s\p{P}]+").alias("words"))
    later = [F.slice("words", i, F.greatest(F.size("words"), F.lit(1))).alias(f"w{i}") for i in (1, 2, 3)]
    groups = words.select("digest", F.explode(F.arrays_zip(*later)).alias("w")).select("digest", F.xxhash64("w.w1", "w.w2", "w.w3").alias("w"))
    count = BANDS * BAND_SIZE
    sketches = groups.groupBy("digest").agg(*[F.min(F.xxhash64("w", F.lit(i))).alias(f"h{i}") for i in range(count)])
    bands = [F.xxhash64(F.lit(i), *[f"h{i * BAND_SIZE + j}" for j in range(BAND_SIZE)]) for i in range(BANDS)]
    sketches = stage(sketches.select("digest", F.array(*[f"h{i}" for i in range(count)]).alias("hashes"), F.array(*bands).alias("bands")), "sketches")
    banded = sketches.select("digest", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("digest").alias("first"), F.count("*").alias("n")).where("n > 1")
    met = banded.join(shared, "band").where("digest <> first").select("digest", "first").distinct()
    firsts = sketches.select(F.col("digest").alias("first"), F.col("hashes").alias("others"))
    equal = F.size(F.filter(F.zip_with("hashes", "others", lambda x, y: x == y), lambda x: x))
    links = met.join(sketches.select("digest", "hashes"), "digest").join(firsts, "first").where(equal >= LEAST_EQUAL)
    return stage(connected_components(links.select(F.col("digest").alias("a"), F.col("first").alias("b")))
                 .withColumnRenamed("node", "digest"), "near-copies")


def _sentences(docs: DataFrame) -> DataFrame:
    """``digest, sentence, entities`` for every sentence with entities; e-mail
    addresses, the only ones with letters, are taken out of the sentence."""
    # The digest has a select of its own: beside the explode, each sentence would carry the whole text.
    digested = docs.select(F.xxhash64("text").alias("digest"), F.split("text", SENTENCE_END).alias("sentences"))
    parts = digested.select("digest", F.explode("sentences").alias("text"))
    found = with_entities(parts.where(F.contains("text", F.lit("@")) | F.col("text").rlike(FOUR_DIGITS)))
    values = F.array_distinct(F.transform(F.concat(*PATTERNS), lambda span: F.lower(span["value"])))
    return found.select("digest", F.regexp_replace("text", PATTERNS["email"], " ").alias("sentence"), values.alias("entities")).where("size(entities) > 0")


def disclosing_terms(docs: DataFrame, least_share: float = LEAST_SHARE) -> tuple[DataFrame, DataFrame]:
    """Terms that give an entity away, and the documents that hold them.

    Returns ``term, entity, share`` and ``doc_id, term``.  All counts are of
    groups of near copies; a term has to stand beside the entity in at least
    ``LEAST_DOCUMENTS`` of them.
    """
    copies = near_copies(docs)

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.join(copies, "digest", "left").withColumn("text_group", F.coalesce("component", "digest"))

    mentions = stage(grouped(_sentences(docs).distinct()).select("text_group", "sentence", "entities"), "mentions")
    with_entity = stage(mentions.select("text_group", F.explode("entities").alias("entity")).distinct()
                        .groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= LEAST_DOCUMENTS), "entities")
    # Only entities of enough documents are paired with the terms around them.
    shown = mentions.select("text_group", "sentence", F.explode("entities").alias("entity")).join(with_entity, "entity", "left_semi")
    terms = F.array_distinct(F.regexp_extract_all(F.lower("sentence"), F.lit(TERM), F.lit(0)))
    pairs = stage(shown.select("text_group", "entity", F.explode(terms).alias("term")).distinct()
                  .groupBy("term", "entity").agg(F.count("*").alias("beside"))
                  .where(F.col("beside") >= LEAST_DOCUMENTS).join(with_entity, "entity"), "pairs")
    total = grouped(docs.select(F.xxhash64("text").alias("digest")).distinct()).select("text_group").distinct().count()

    def share(n_term: str) -> Column:
        return 1 - F.log(F.greatest(F.lit(1.0), F.col(n_term) / F.col("beside"))) / F.log(F.lit(total + 1) / F.col("n_entity"))

    # Sentences with entities alone show most terms to be too common, so that only the others are counted in all texts.
    among = mentions.select("text_group", F.explode(terms).alias("term")).distinct().groupBy("term").agg(F.count("*").alias("n_least"))
    pairs = stage(pairs.join(among, "term").where(share("n_least") >= least_share).drop("n_least"), "pairs")
    words = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(TERM), F.lit(0))).alias("terms")).select("doc_id", "digest", F.explode("terms").alias("term"))
    held = words.join(pairs.select("term").distinct(), "term", "left_semi").select("digest", "term").distinct()
    with_term = grouped(held).select("text_group", "term").distinct().groupBy("term").agg(F.count("*").alias("n_term"))
    terms = pairs.join(with_term, "term").select("term", "entity", share("n_term").alias("share")).where(F.col("share") >= least_share)
    terms = stage(terms, "terms")
    return terms, stage(words.select("doc_id", "term").join(terms.select("term").distinct(), "term", "left_semi"), "holders")


def find_disclosures(docs: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Every span of ``docs`` to be removed.

    Returns ``doc_id, text, email, ip, card, phone, term`` for every row: the
    last five are arrays of ``start, end, value`` in code points, end
    exclusive, in order of start.  Spans of one kind never overlap; terms don't
    overlap entities either.  A null text is empty; rows without doc_id get no
    terms; other columns are left out.
    """
    docs = keyed_text(docs)
    _, holders = disclosing_terms(docs, least_share)
    listed = holders.groupBy("doc_id").agg(F.concat_ws("|", F.array_sort(F.collect_set("term"))).alias("terms"))
    found = with_entities(docs).join(listed, "doc_id", "left")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?iu:"), "terms", F.lit(r")(?![\p{L}\p{N}])"))
    spans = F.when(F.col("terms").isNotNull(), located(F.col("text"), pattern))
    apart = F.filter(spans, lambda t: ~F.exists(F.concat(*PATTERNS), lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return found.select("doc_id", "text", *PATTERNS, F.coalesce(apart, F.array().cast(SPANS)).alias("term"))


KINDS = (*PATTERNS, "term")


def sanitised(text: Column) -> Column:
    """``text`` with each entity generalised to its kind, as in ``[email]``,
    and each disclosing term removed; overlapping spans become one."""

    def marked(kind: str) -> Column:
        mark = F.lit("" if kind == "term" else f"[{kind}]")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), mark.alias("mark")))

    spans = F.array_sort(F.concat(*map(marked, KINDS)))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))) \
            .otherwise(F.struct(s["end"].alias("at"), F.concat(done["out"], gap, s["mark"]).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def sanitise(docs: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``docs`` with personal data taken out of ``text``, all rows and columns
    kept; ``n_chars``, if there, is the new length of a changed text.  Texts
    without findings, null ones included, stay as they are."""
    _, holders = disclosing_terms(keyed_text(docs), least_share)
    listed = holders.groupBy(F.col("doc_id").alias("_owner")).agg(
        F.concat_ws("|", F.array_sort(F.collect_set("term"))).alias("_terms"))
    rows = docs.join(listed, docs["doc_id"] == F.col("_owner"), "left")
    found = with_entities(rows.select(F.struct(*[rows[c] for c in docs.columns]).alias("row"), "_terms",
                                      F.coalesce("text", F.lit("")).alias("text")))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?iu:"), "_terms", F.lit(r")(?![\p{L}\p{N}])"))
    spans = F.when(F.col("_terms").isNotNull(), located(F.col("text"), pattern))
    clean = found.withColumn("term", F.coalesce(spans, F.array().cast(SPANS))).withColumn("clean", sanitised(F.col("text")))
    changed = F.col("clean") != F.col("text")
    columns = {"text": F.when(changed, F.col("clean")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(changed, F.length("clean").cast(kind)).otherwise(F.col("row.n_chars"))
    return clean.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
