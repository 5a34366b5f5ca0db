"""Personal data: wide patterns propose spans, boosted trees judge them by form and surroundings.

Spans that pass a strict check (a checksum, a range, a digit count) always count, as do accounts
with right check digits and numbers that the text calls a phone. They also teach the trees: a
proposal that touches or is one of them is a positive example, any other a negative one. Numbers laid
out as a phone, but not called one, are neither.
The trees then find spans of the same look that no strict form covers. They are turned into column
expressions, so both steps run without Python on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.native import blocks_of, joined, let, piece, spans_of, touching
from orchard.session import materialize

_LOCAL = r"[A-Za-z0-9._%+-]"
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Strict forms in rank order. An address starts where its characters do, or where the last match ended.
FORMS = [
    ("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]
#: Wider forms, proposed to the trees.
PROPOSALS = [
    ("number", r"(?<![0-9])\(?[0-9]{2,4}\)?[\x20./-]?[0-9]{2,4}[\x20./-]?[0-9]{3,}(?:[\x20-][0-9]{2,})*+"),
    ("account", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3}|[A-Z0-9]{0,3})\b"),
    ("address", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]+)*+"),
]
CUES = r"(?i)(?:phone|tel|call|mobile|fax|mail|contact|card|visa|account|iban|ssn|number|born)[^A-Za-z]{0,8}$"
#: Words before a phone number, and numbers that look like one without them.
PHONE_CUE = r"(?i)\b(?:tele)?(?:phone|tel|call|mobile|cell|fax)(?:\x20(?:us|me|no|number|at|on|is)){0,2}[^A-Za-z0-9]{0,4}$"
PHONE_LAYOUT = r"^(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-]?[0-9]{4}$"
TRAINING_ROWS, TREES, DEPTH, LEAST_PRECISION = 20_000, 8, 3, 0.95


def passes_luhn(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits ends in 0."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, n - i + 1, F.lit(1)).cast("int")
        twice = d * 2
        return total + F.when(i % 2 == 1, d).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an account number's check digits are right: with its first four characters last and
    letters as 10 to 35, it leaves 1 when divided by 97."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(plain, 5, 1 << 20), F.substring(plain, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


def is_confirmed(kind: Column, value: Column, before: Column) -> Column:
    """Whether a proposal's own check digits or the words before it tell what it is."""
    phone = before.rlike(PHONE_CUE) & F.regexp_count(value, F.lit("[0-9]")).between(7, 15) & ~value.rlike(r"^(?:19|20)[0-9]{2}[./-]")
    return F.when(kind == "account", passes_mod_97(value)).when(kind == "number", phone).otherwise(False)


def is_valid(kind: str, value: Column) -> Column:
    """The strict check of a form."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.length(digits).between(12, 19) & F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)


def features(value: Column, before: Column, after: Column) -> list[Column]:
    """Format and context of a proposal; none of them repeats a strict check."""
    count = lambda p: F.regexp_count(value, F.lit(p)).cast("double")
    return [
        F.length(value).cast("double"), count("[0-9]"), count("[A-Za-z]"), count("[ ]"), count("[-./]"), count("[()]"),
        count("@"), count("[0-9]+"), F.size(F.array_distinct(F.split(value, ""))).cast("double"),
        F.length(F.regexp_extract(value, "[0-9]+$", 0)).cast("double"),
        before.rlike(CUES).cast("double"), before.rlike(r"[0-9A-Za-z.+]$").cast("double"),
        after.rlike("^[0-9A-Za-z]").cast("double"),
    ]


def proposed(text: Column) -> Column:
    """Struct of the checked spans and of all proposals with their features."""
    checked = F.concat(*[
        spans_of(text, p, k, rank, _check(k)) for rank, (k, p) in enumerate(FORMS)
    ])
    wide = F.concat(*[spans_of(text, p, k, len(FORMS) + i) for i, (k, p) in enumerate(PROPOSALS)])

    def described(x: Column) -> Column:
        def one(s: Column, i: Column) -> Column:
            start = F.greatest(s["start"] - 24, F.lit(0))
            before = piece(x["blocks"], start, s["start"] - start)
            return F.struct(
                s.alias("span"), F.array(*features(s["value"], before, piece(x["blocks"], s["end"], F.lit(4)))).alias("x"),
                is_confirmed(s["kind"], s["value"], before).alias("sure"), F.get(x["touching"], i).alias("touches"))

        return F.struct(x["checked"].alias("checked"), F.transform(x["wide"], one).alias("wide"))

    with_touching = lambda s: F.struct(
        s["checked"].alias("checked"), s["wide"].alias("wide"), blocks_of(text).alias("blocks"), touching(s["wide"], s["checked"]).alias("touching"))
    return let(let(F.struct(checked.alias("checked"), wide.alias("wide")), with_touching), described)


def _check(kind: str):
    return lambda v: is_valid(kind, v)


def _tree(node, x: Column) -> Column:
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(x[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), x)).otherwise(_tree(node.rightChild(), x))


def fit_judge(examples: DataFrame):
    """A function from a feature array to a probability, and the least probability of each kind.

    ``examples`` has ``kind``, ``x`` and ``label``. At most ``TRAINING_ROWS`` of them, in the order
    of their hash, are drawn, and two thirds of those fit the trees. All other examples set the limits. A kind's limit is
    midway below the lowest score from which on ``LEAST_PRECISION`` of the held-out
    proposals were right, but at least a half; a kind never right gets none, and with one class only there is no judge (None).
    """
    key = F.xxhash64("kind", "x", "id")
    used = materialize(examples.withColumn("key", key).orderBy("key").limit(TRAINING_ROWS))
    last = used.agg(F.max("key")).first()[0]
    fits = (F.col("key") <= F.lit(last)) & (F.pmod("key", F.lit(3)) != 0)
    fit = used.where(fits).select(array_to_vector("x").alias("features"), "label")
    if last is None or fit.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, minInstancesPerNode=10, seed=7).fit(fit)
    roots = [(t._call_java("rootNode"), w) for t, w in zip(model.trees, model.treeWeights)]

    def probability(x: Column) -> Column:
        margin = reduce(lambda a, b: a + b, [_tree(root, x) * w for root, w in roots])
        return 1 / (1 + F.exp(-2 * margin))

    held = examples.withColumn("key", key).where(~fits).select("kind", "label", F.floor(probability(F.col("x")) * 50).alias("bin"))
    bins: dict[str, list] = {}
    for r in held.groupBy("kind", "bin").agg(F.count("*").alias("n"), F.sum("label").alias("right")).collect():
        bins.setdefault(r["kind"], []).append((r["bin"], r["n"], r["right"]))
    limits = {}
    for kind, rows in bins.items():
        n = right = 0.0
        rows = sorted(rows, reverse=True)
        for (at, more, good), (below, *_) in zip(rows, [*rows[1:], (0,)]):
            n, right = n + more, right + good
            if right and right >= LEAST_PRECISION * n:
                limits[kind] = max((at + below + 1) / 100, 0.5)
    return probability, limits


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``checked`` spans, and ``judged`` ones that touch none of them.

    Null text counts as empty; other columns are ignored. The texts are read once; proposals are
    stored, a few per text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = materialize(docs.select(F.col(id_col).alias("id"), proposed(text).alias("p")).select("id", "p.*"))

    def label(c: Column) -> Column:
        open_ = (c["span"]["kind"] == "number") & c["span"]["value"].rlike(PHONE_LAYOUT)
        return F.when(c["sure"] | c["touches"], 1.0).when(~open_, 0.0)

    examples = found.where(F.size("wide") > 0).select(
        "id", F.explode(F.transform("wide", lambda c: F.struct(
            c["span"]["kind"].alias("kind"), c["x"].alias("x"), label(c).alias("label")))).alias("e")
    ).select("id", "e.*").where("label is not null")
    judge = fit_judge(examples)
    probability, limits = judge or (lambda x: F.lit(0.0), {})

    def chosen(c: Column) -> Column:
        limit = F.lit(2.0)
        for kind, at in limits.items():
            limit = F.when(c["span"]["kind"] == kind, at).otherwise(limit)
        return ~c["touches"] & (c["sure"] | (probability(c["x"]) >= limit))

    judged = F.transform(F.filter("wide", chosen), lambda c: c["span"])
    return found.select(F.col("id").alias(id_col), "checked", judged.alias("judged"))


def summarise_personal_data(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts by checked form, a digest of the checked spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        id_col, *[count(k) for k, _ in FORMS], F.sha2(joined(F.col("checked")), 256).alias("base_sha256"),
        joined(F.concat("checked", "judged")).alias("spans"),
    )
