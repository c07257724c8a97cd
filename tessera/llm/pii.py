"""Find personal data: many candidate spans, judged by boosted trees.

Four exact patterns give spans that always count.  Around runs of digits and
written-out addresses, further candidates are proposed with all borders that
could be right, so they overlap.  Gradient-boosted trees learn from the exact
spans, and from proposals that miss their borders, what real data looks like;
a threshold for each kind, set on proposals that the trees have not seen,
selects further spans.  All proposals count: those that look the same are one
example with a weight.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import join_hot, save
from tessera.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Share of selected proposals that must be right when a threshold is set.
PRECISION = 0.95

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBERS = re.compile(r"\+?\(?[0-9](?:[\x20().-]{0,3}[0-9])+")
_ONLY_DIGITS = dict.fromkeys(map(ord, " ().-+"))
_GROUP = re.compile(r"[0-9]+")
_SPELT = re.compile(r"\b([A-Za-z0-9._%+-]{1,64}) ?[(\[](?:at|AT)[)\]] ?([A-Za-z0-9-]+(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]+)+)")

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_PROPOSAL = pa.struct([*_SPAN, ("label", pa.int32()), ("features", pa.list_(pa.float64()))])


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four patterns, by kind and start."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        # No @ is part of a local part, so no two searches look at the same characters.
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            found.append(("email", start, domain.end()))
            done = domain.end()
        at = text.find("@", max(done, at + 1))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span, and what stands around it."""
    span, before = text[start:end], text[max(0, start - 24) : start].lower()
    groups = [len(g) for g in _GROUP.findall(span)]
    digits = "".join(_GROUP.findall(span))
    return [
        float(KINDS.index(kind)), float(len(digits)), float(len(groups)), float(max(groups, default=0)), float(min(groups, default=0)),
        float(groups[0] if groups else 0), float(groups[-1] if groups else 0), float(span.startswith("+")), float("(" in span),
        float(len(set(span) - set("0123456789"))), float(len(digits) > 1 and luhn(digits)),
        float(text[start - 1 : start].isalnum()), float(text[end : end + 1].isalnum()),
        float(any(cue in before for cue in ("tel", "phone", "call", "mobil", "fax"))), float("card" in before), float("mail" in before),
    ]


def proposals(text: str, exact: list[tuple[str, int, int]]) -> list[tuple]:
    """Candidates (kind, start, end, label, features); the label is null where no exact span tells right from wrong."""
    out = []
    known = {kind: [(s, e) for k, s, e in exact if k == kind] for kind in KINDS}
    for run in _NUMBERS.finditer(text):
        groups = [(m.start(), m.end()) for m in _GROUP.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            total = 0
            for a, end in groups[i:]:
                total += end - a
                if total > 19:
                    break
                lead = start
                while lead > run.start() and text[lead - 1] in "+(":
                    lead -= 1
                for kind, low, high, left in (("card", 13, 19, start), ("phone", 9, 15, lead)):
                    if low <= total <= high:
                        over = [s for s in known[kind] if s[0] < end and left < s[1]]
                        label = int((left, end) in over) if over else None
                        if label is None and any(s < end and left < e for _, s, e in exact):
                            label = 0  # part of exact data of another kind
                        glued = text[left - 1 : left].isalnum() or text[end : end + 1].isalnum()
                        if label is None and (glued or kind == "card" and not luhn(text[left:end].translate(_ONLY_DIGITS))):
                            label = 0  # cut out of a longer string, or with a wrong check digit
                        out.append((kind, left, end, label, _features(text, kind, left, end)))
    out += [("email", *m.span(), None, _features(text, "email", *m.span())) for m in _SPELT.finditer(text)]
    out += [("email", s, e, 1, _features(text, "email", s, e)) for s, e in known["email"]]
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        texts = [t.as_py() or "" for t in batch.column(1)]
        exact = [exact_spans(t) for t in texts]
        more = [proposals(t, e) for t, e in zip(texts, exact)]
        yield pa.record_batch(
            [pa.array(range(row, row + len(batch)), pa.int64()), batch.column(0),
             pa.array([[dict(zip(("kind", "start", "end"), s)) for s in e] for e in exact], pa.list_(_SPAN)),
             pa.array([[dict(zip(("kind", "start", "end", "label", "features"), p)) for p in m] for m in more], pa.list_(_PROPOSAL))],
            ["row", "id", "exact", "proposals"],
        )
        row += len(batch)


def _select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact spans and, the likeliest first, selected ones that overlap nothing taken before."""
    for batch in batches:
        out = []
        for exact, more in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            spans = list(exact)
            for new in sorted(more or (), key=lambda m: (-m["p"], m["start"] - m["end"], m["start"], m["kind"])):
                if all(new["end"] <= s["start"] or s["end"] <= new["start"] for s in spans):
                    spans.append({k: new[k] for k in ("kind", "start", "end")})
            out.append(sorted(spans, key=lambda s: (KINDS.index(s["kind"]), s["start"])))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(out, pa.list_(_SPAN))], ["id", "exact", "spans"])


def _judge(candidates: DataFrame) -> DataFrame | None:
    """Candidates with a likelihood ``p`` above their kind's threshold; none if there is nothing to learn from."""
    # A third of all rows sets the thresholds.
    known = save(
        candidates.filter("label is not null").withColumn("test", F.pmod(F.xxhash64("row"), F.lit(3)) == 0)
        .groupBy("test", "kind", "features", F.col("label").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight")),
        "pii-examples",
    )
    if known.filter("not test").agg(F.count_distinct("label")).first()[0] < 2:
        return None
    model = GBTClassifier(featuresCol="vector", weightCol="weight", maxIter=12, maxDepth=4, stepSize=0.3, seed=1, cacheNodeIds=False).fit(
        known.filter("not test").withColumn("vector", array_to_vector("features")).select("vector", "label", "weight"))

    def judged(df: DataFrame) -> DataFrame:
        return model.transform(df.withColumn("vector", array_to_vector("features"))).withColumn("p", vector_to_array("probability")[1])

    likeliest = Window.partitionBy("kind").orderBy(F.desc("p"))
    tested = judged(known.filter("test")).groupBy("kind", "p").agg(F.sum("weight").alias("seen"), F.sum(F.col("weight") * F.col("label")).alias("right"))
    proven = tested.select("kind", "p", F.sum("seen").over(likeliest).alias("seen"), F.sum("right").over(likeliest).alias("right")).filter(F.col("right") >= PRECISION * F.col("seen"))
    limits = dict.fromkeys(KINDS, 2.0)  # nothing passes without proof
    limits |= {r.kind: r.p for r in proven.groupBy("kind").agg(F.min("p").alias("p")).collect()}
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.col("kind"))
    return judged(candidates.filter("label is null")).filter(F.col("p") >= limit)


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the ``exact`` spans and all ``spans`` (kind, start, end), by kind and start.

    Positions count code points, the end is exclusive.  Null and empty texts have
    no spans.  Repeated rows are treated one by one.  Tables without exact spans
    to learn from give exact spans only.
    """
    span = "array<struct<kind:string,start:long,end:long>>"
    kind = df.schema[id_col].dataType.simpleString()
    found = save(
        df.select(id_col, text_col).mapInArrow(
            _scan, f"row long, id {kind}, exact {span}, proposals array<struct<kind:string,start:long,end:long,label:int,features:array<double>>>"),
        "pii-candidates",
    )
    selected = _judge(found.select("row", F.explode("proposals").alias("c")).select("row", "c.*"))
    if selected is None:
        return found.select(F.col("id").alias(id_col), "exact", F.col("exact").alias("spans"))
    selected = selected.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", "p")).alias("more"))
    return join_hot(found.select("row", "id", "exact"), selected, ["row"], "left").select("id", "exact", "more").mapInArrow(
        _select, f"id {kind}, exact {span}, spans {span}").withColumnRenamed("id", id_col)


def listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact spans, and all spans as text."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.size(F.filter(F.col("exact.kind"), F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed("exact"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )
