"""Personal data in text: e-mail addresses, IP addresses, card numbers and phone numbers.

Exact rules find what is certainly well formed. They miss what is written
unusually or runs into other digits, so looser patterns propose further,
overlapping candidates. Most real ones carry a mark that look-alikes have only by
chance: a card's check sum, the plus sign of a phone number. Gradient-boosted
trees learn from all candidates how often the mark comes with a format and
surroundings, without seeing it. A candidate is added if it is possible and of a
sort that carries the mark clearly more often than chance: of two numbers with a
right check sum, the one after "pay" is added, the one among order numbers isn't.

Everything runs as built-in column expressions: the trained trees are written
out as one. The texts are read once, in time that grows with their finds.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecon.llm.texts import stored, text_of

KINDS = ("email", "ip", "card", "phone")

# The rules. A run of characters is tried once, from its first one: if that fails, so would the rest of the run.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Candidates: written-out signs, other separators, and numbers that stand next to others.
CANDIDATES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]{1,63}+(?:(?:\.| \. | ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63}+){1,5}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:[.:-][0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|(?<![0-9])[0-9]{2,4})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
}
CLUES = {
    "email": "(?i)mail|contact|write",
    "ip": "(?i)server|host|address|login",
    "card": "(?i)card|visa|credit|pay|account",
    "phone": "(?i)phone|call|tel|mobile|fax",
    "other number": "(?i)order|invoice|ticket|serial|version|part|item|total|date",
}
CONTEXT = 24

# How often a look-alike of each kind carries the kind's mark by chance.
CHANCE = {"email": 0.05, "ip": 0.05, "card": 0.1, "phone": 0.05}
TREES, DEPTH, STEP = 8, 3, 0.4
LEVELS, LEAST_EXAMPLES = 10, 20
# Made-up texts that are always learned from as well, so that small tables need no other way.
FIRST_EXAMPLES = (
    "write to ann.lee@example.org or to bob7@mail.example.com, see joe@example.net",
    "pay with card 4111111111111111 or 5500 0055 5555 5559, or 4012888888881881 there",
    "call +1 (212) 555-0123 or phone +1 212 555 0188, then +1 (212) 555-0145 or (212) 555-0150",
    "server 10.0.0.1 and host 192.168.0.7, then 10.1.2.3 there",
    "order 1234567890123456 and ticket 9876543210987654, order 1111222233334445 then 1234567890 and 2223334444 there",
    "at 10:20:30:40 and 5-12-20-7 or 11:21:31:41, version 300.1.2.999 then 2-3-4-5",
)
SPAN = "array<struct<kind:int,start:bigint,end:bigint,match:string,before:string,after:string>>"
BLOCK = 64


class CandidateModel:
    """Trees written as a column of a candidate's features, and from which score on each kind is added."""

    def __init__(self, trees: str, thresholds: list[float]):
        self.trees, self.thresholds = trees, thresholds

    def accepts(self, candidate: Column) -> Column:
        limit = F.array(*[F.lit(t) for t in self.thresholds])[candidate["kind"]]
        return candidate["possible"] & (F.transform(F.array(candidate["features"]), lambda f: score_column(self.trees, f))[0] >= limit)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The documents' doc_id with ``base`` and ``added``: arrays of (kind, start, end, match).

    ``kind`` is a place in ``KINDS``; offsets count code points, the end is
    exclusive; spans are ordered by kind, then start. ``base`` holds the rules'
    finds, ``added`` the accepted candidates that overlap none of them. Null
    and empty texts have no spans. Trees and thresholds are fitted on the
    candidates of all documents.
    """
    scanned = stored(_scanned(docs.select("doc_id", text_of("text").alias("text"))), "personal-data-candidates")
    model = train(scanned)
    added = F.filter("candidates", lambda c: c["free"] & model.accepts(c))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(*[s[name].alias(name) for name in ("kind", "start", "end", "match")]))
    return scanned.select("doc_id", "base", F.array_sort(plain(added)).alias("added"))


def _scanned(texts: DataFrame) -> DataFrame:
    """Each document's ``base`` spans and its ``candidates`` with what is known of them."""
    patterns = {f"{k}_{i}": p[kind] for k, p in (("rule", RULES), ("loose", CANDIDATES)) for i, kind in enumerate(KINDS)}
    matches = [F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(name) for name, p in patterns.items()]
    pieces = [F.split("text", p).alias(f"{name}_between") for name, p in patterns.items()]
    spans = texts.select("doc_id", *matches, *pieces).select("doc_id", *[_located(name, int(name[-1])).alias(name) for name in patterns])
    rules = [f"rule_{i}" for i in range(len(KINDS))]
    spans = spans.withColumns({name: F.filter(name, _valid(kind)) for name, kind in zip(rules, KINDS)})
    found = F.concat(*[f"loose_{i}" for i in range(len(KINDS))])
    free = lambda c: reduce(Column.__and__, [~_overlaps(c, F.col(name)) for name in rules])
    known = F.transform(found, lambda c: F.struct(*[c[n].alias(n) for n in ("kind", "start", "end", "match")], free(c).alias("free"), *_described(c)))
    base = F.transform(F.concat(*rules), lambda s: F.struct(*[s[n].alias(n) for n in ("kind", "start", "end", "match")]))
    return spans.select("doc_id", base.alias("base"), known.alias("candidates"))


def _located(name: str, kind: int) -> Column:
    """The spans of a pattern's matches with some text around them, from the pieces of text between the matches.

    Places are running sums. They are worked out for blocks of matches first,
    then within each block, so that no long list is copied for every match.
    """
    matches, between = F.col(name), F.col(f"{name}_between")

    def with_surroundings(match: Column, i: Column) -> Column:
        previous = F.when(i > 0, F.concat(F.right(F.get(between, i - 1), F.lit(CONTEXT)), F.get(matches, i - 1))).otherwise("")
        before = F.right(F.concat(previous, F.right(F.get(between, i), F.lit(CONTEXT))), F.lit(CONTEXT))
        after = F.coalesce(F.left(F.get(between, i + 1), F.lit(1)), F.lit(""))
        return F.struct(match.alias("match"), F.length(F.get(between, i)).cast("bigint").alias("gap"), before.alias("before"), after.alias("after"))

    def step(done: Column, m: Column) -> Column:
        start = done["at"] + m["gap"]
        end = start + F.length(m["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), m["match"].alias("match"), m["before"].alias("before"), m["after"].alias("after"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def placed(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0).cast("bigint"), lambda total, m: total + m["gap"] + F.length(m["match"])))
        starts = F.aggregate(lengths, F.array(F.lit(0).cast("bigint")), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
        begin = lambda at: F.struct(at.alias("at"), F.array().cast(SPAN).alias("spans"))
        located = F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), lambda block, at: F.aggregate(block, begin(at), step, lambda done: done["spans"]))
        return F.flatten(located)

    def in_blocks(known: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(known) - 1) / BLOCK).cast("int")), lambda b: F.slice(known, b * BLOCK + 1, F.lit(BLOCK)))

    once = lambda value, use: F.transform(F.array(value), use)[0]
    spans = once(F.transform(matches, with_surroundings), lambda known: once(in_blocks(known), placed))
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(SPAN))


def _valid(kind: str):
    digits = lambda span: F.regexp_replace(span["match"], "[^0-9]", "")
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["match"], r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3) & (F.substring(F.concat(F.lit("000"), part), -3, 3).cast("int") <= 255)),
        "card": lambda s: F.length(digits(s)).between(16, 19) & (_luhn(digits(s)) % 10 == 0),
        "phone": lambda s: F.length(digits(s)).between(8, 15),
    }[kind]


def _luhn(digits: Column) -> Column:
    """The card check sum: every second digit from the right counts twice, less 9 above 9."""
    values = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0))


def _overlaps(span: Column, others: Column) -> Column:
    """Whether a span overlaps any of a kind's finds, which are in order and apart; the last that starts before its end is looked up."""

    def further(below: Column, jump: Column) -> Column:
        there = below + jump
        return F.when((there <= F.size(others)) & (F.get(others, there - 1)["start"] < span["end"]), there).otherwise(below)

    jumps = F.transform(F.sequence(F.length(F.bin(F.size(others))) - 1, F.lit(0)), lambda bit: F.pow(F.lit(2), bit).cast("int"))
    return F.coalesce(F.get(others, F.aggregate(jumps, F.lit(0), further) - 1)["end"] > span["start"], F.lit(False))


def _described(span: Column) -> list[Column]:
    """A candidate's ``features``, whether it is ``marked`` as right ones are, and whether it is ``possible`` at all.

    The features don't tell the mark: no check sum, plus sign or country code, and no written-out signs.
    """
    match, before, kind = span["match"], span["before"], span["kind"]
    digits = F.regexp_replace(match, "[^0-9]", "")
    octets = F.transform(F.split(match, "[.:-]"), lambda part: F.coalesce(part.try_cast("int"), F.lit(999)))
    small, right_sum = F.forall(octets, lambda o: o <= 255), _luhn(digits) % 10 == 0
    by_kind = lambda email, ip, card, phone: F.when(kind == 0, email).when(kind == 1, ip).when(kind == 2, card).otherwise(phone)
    values = [
        *[kind == i for i in range(len(KINDS))],
        *[before.rlike(clue) for clue in CLUES.values()],
        before.rlike("[A-Za-z0-9_]$") | span["after"].rlike("^[A-Za-z0-9_]"),
        by_kind(F.lit(False), match.rlike("[:-]"), match.rlike("[^0-9]"), F.right(match, F.lit(10)).rlike("[^0-9]")),
        F.size(F.array_distinct(F.split(F.right(digits, F.lit(7)), ""))),
    ]
    marked = by_kind(match.rlike("^[^ (\\[]+$"), small & ~match.rlike("[:-]"), right_sum, match.startswith("+"))
    possible = by_kind(match.rlike("[A-Za-z]{2}$"), small, right_sum, F.lit(True))
    return [F.array(*[v.cast("double") for v in values]).alias("features"), marked.alias("marked"), possible.alias("possible")]


def train(scanned: DataFrame) -> CandidateModel:
    """Trees that tell how often candidates like a given one carry their kind's mark, and each kind's threshold.

    Every candidate counts. Features have few different values, so candidates that
    are alike are counted first and learned from as one example of that weight.
    """
    spark = scanned.sparkSession
    seeds = _scanned(spark.createDataFrame([(None, text) for text in FIRST_EXAMPLES], "doc_id string, text string"))
    listed = lambda rows: rows.select(F.explode("candidates").alias("c")).select("c.kind", "c.features", F.col("c.marked").cast("double").alias("label"))
    alike = lambda rows: listed(rows).groupBy("kind", "features", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    counted = stored(alike(scanned), "personal-data-examples")
    examples = counted.unionByName(alike(seeds)).select("label", "weight", array_to_vector("features").alias("features"))
    learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=1, weightCol="weight")
    trees = learner.fit(examples).toDebugString

    level = F.least(F.floor(score_column(trees, F.col("features")) * LEVELS), F.lit(LEVELS - 1)).cast("int").alias("level")
    levels = counted.groupBy("kind", level).agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("marked"))
    shares = {(r.kind, r.level): (r.n, r.marked) for r in levels.collect()}
    return CandidateModel(trees, [_threshold(CHANCE[kind], [shares.get((i, b), (0, 0)) for b in range(LEVELS)]) for i, kind in enumerate(KINDS)])


def _threshold(chance: float, levels: list[tuple[float, float]]) -> float:
    """The score from which at least every second marked candidate is a real one.

    If a share r of the candidates is marked, chance explains all but
    (r - chance) / (1 - chance). The share is counted for each level of the score;
    where there are too few examples for that, the score itself is taken for it.
    """
    needed = chance / (0.5 + 0.5 * chance)
    lowest = LEVELS
    for level in reversed(range(LEVELS)):
        n, marked = levels[level]
        if (marked / n if n >= LEAST_EXAMPLES else (level + 0.5) / LEVELS) < needed:
            break
        lowest = level
    return lowest / LEVELS


def score_column(trees: str, features: Column) -> Column:
    """The probability given by boosted trees in Spark's printed form, as one column expression."""
    sums = []
    for weight, body in re.findall(r"Tree \d+ \(weight ([-\d.E]+)\):\n((?:    .*\n?)+)", trees):
        lines = iter(body.strip().splitlines())
        sums.append(_tree(lines, features) * float(weight))
    margin = reduce(Column.__add__, sums)
    return 1 / (1 + F.exp(-2 * margin))


def _tree(lines, features: Column) -> Column:
    line = next(lines).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split()[-1]))
    place, limit = re.search(r"feature (\d+) <= ([-\d.E]+)", line).groups()
    below = _tree(lines, features)
    next(lines)
    return F.when(features[int(place)] <= float(limit), below).otherwise(_tree(lines, features))
