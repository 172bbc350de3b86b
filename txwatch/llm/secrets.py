"""Secret scanning through a trigram inverted index.

Most patterns can only match where certain letter triples occur.  Each regular
expression is turned into a Boolean trigram query: alternatives, each a set of
trigrams that must all be present.  The index holds, for the trigrams that some
query names, the texts that have them.  Intersecting these postings gives the
candidates of each pattern, and only they are searched with it.  Patterns
without mandatory trigrams, such as long hex numbers, are run on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.common import broadcast_if_small, stored
from txwatch.sources.tables import load_input


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats found besides the rules above: private keys, and tokens of code hosts and chat services.
MORE_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
_MOST_STRINGS = 64
_MATCHES_PER_CHUNK = 256
_SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of lower-case trigrams, one of which every match's text has in full.

    None if some match needs no trigram.
    """
    gap = None

    def strings(tokens) -> list[tuple]:
        """What a sequence can match: tuples of literal pieces, with gaps where anything may stand."""
        out = [()]
        for op, value in tokens:
            name = str(op)
            if name == "LITERAL":
                part = [(chr(value).lower(),)]
            elif name == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
                part = [(chr(v).lower(),) for _, v in value]
            elif name == "SUBPATTERN":
                part = strings(value[-1])
            elif name == "BRANCH":
                part = [s for branch in value[1] for s in strings(branch)]
            elif name == "MAX_REPEAT":
                least, most, body = value
                inner = strings(body)
                part = [()] + inner if (least, most) == (0, 1) else [s + (gap,) for s in inner] if least else [(gap,)]
            elif name == "AT":
                part = [()]
            else:
                part = [(gap,)]
            if len(out) * len(part) > _MOST_STRINGS:
                part = [(gap,)]
            out = list(dict.fromkeys(a + b for a, b in product(out, part)))
        return out

    query = set()
    for pieces in strings(re._parser.parse(pattern)):
        runs = "".join("\0" if p is gap else p for p in pieces).split("\0")
        query.add(frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)))
    # An alternative that includes a weaker one adds nothing.
    return None if frozenset() in query else sorted((q for q in query if not any(o < q for o in query)), key=sorted)


def candidate_rules(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` and the ``kinds`` of the indexed rules that the text with this key may match."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    queries = {kind: query for kind, query in queries.items() if query}
    named = sorted({t for query in queries.values() for q in query for t in q})
    lower = F.col("lower")
    postings = texts.select("key", F.lower("text").alias("lower")).select("key", F.explode(F.filter(F.array(*(F.when(lower.contains(t), F.lit(t)) for t in named)),
                                                      lambda t: t.isNotNull())).alias("trigram"))
    # Intersect the postings: a text is left where one alternative has all its trigrams.
    held = postings.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    fits = [F.when(F.exists(F.array(*(F.array(*map(F.lit, sorted(q))) for q in query)),
                            lambda q: F.size(F.array_except(q, "held")) == 0), F.lit(kind)) for kind, query in queries.items()]
    return held.select("key", F.filter(F.array(*fits), lambda k: k.isNotNull()).alias("kinds")).filter(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """Array of (start, place, end, kind) of a rule's matches, leftmost first, in code points."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    rows = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(whole, F.length).alias("size"),
                        F.transform(value, F.length).alias("value"))
    none = F.array().cast(_SPANS)
    length = lambda row: row["gap"] + F.coalesce(row["size"], F.lit(0))

    def add(done: Column, row: Column) -> Column:
        begin, end = done["at"] + row["gap"], done["at"] + length(row)
        span = F.array(F.struct(begin.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(row["value"] >= rule.least, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def add_chunk(done: Column, chunk: Column) -> Column:
        spans = F.aggregate(chunk, F.struct(done["at"].alias("at"), none.alias("spans")), add, lambda inner: inner["spans"])
        end = F.aggregate(chunk, done["at"], lambda at, row: at + length(row))
        return F.struct(end.alias("at"), F.concat(done["chunks"], F.array(spans)).alias("chunks"))

    # Adding to an array copies it, so matches are gathered in chunks.
    last = F.floor((F.size(rows) - 1) / _MATCHES_PER_CHUNK).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(rows, i * _MATCHES_PER_CHUNK + 1, F.lit(_MATCHES_PER_CHUNK)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("chunks"))
    return F.aggregate(chunks, start, add_chunk, lambda done: F.flatten(done["chunks"]))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES + MORE_RULES) -> DataFrame:
    """Per document: id and ``found``, an array of (start, place, end, kind) by start and the rules' order.

    Offsets are code points, ends exclusive.  Matches of one rule don't
    overlap; those whose group is too short are dropped, without looking for
    others inside them.  A null text counts as empty.
    """
    # Texts are known by their hash, so null or repeated ids need no care; a collision only adds a candidate.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    candidates = stored(candidate_rules(texts, rules), "secret-candidates")
    found = texts.join(broadcast_if_small(candidates), "key", "left")
    parts = []
    for place, rule in enumerate(rules):
        spans = rule_spans(F.col("text"), rule, place)
        indexed = trigram_query(rule.pattern) is not None
        parts.append(F.when(F.array_contains("kinds", rule.kind), spans) if indexed else spans)
    none = F.array().cast(_SPANS)
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat(*(F.coalesce(p, none) for p in parts))).alias("found"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the three main kinds' spans, and all spans."""
    found = secret_spans(load_input(spark, data_dir, "documents"))
    main = F.filter("found", lambda s: s["place"] < len(RULES))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(r.kind) for r in RULES), F.sha2(_listed(main), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
