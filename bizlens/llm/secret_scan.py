"""Secrets in texts: known forms, and strings that look random to a character model.

Three patterns find assignments of passwords and keys, cloud access keys and long hexadecimal
strings. What has no such form is judged by two Markov models of characters, one of random strings
and one of ordinary identifiers, both learned from labelled samples: a long run of identifier
characters is reported if the first model explains it much better than the second.

Everything here is built from Spark SQL expressions and works on one row at a time, so a scan needs
no shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.arrays import running_total

#: Pattern, capturing group and least length of that group for every kind of secret, in report order.
#: Lengths of the last two are part of the pattern, which keeps short runs from becoming matches.
#: The patterns are tried at every place of a text, so most places must fail early: the first three letters of
#: an assignment are looked at before its words are tried in turn, and classes list their characters one by one,
#: which Java looks up in a table, while it tests range after range.
FORMS = {
    "assign": (
        "(?=[AaPpSsTt][AaEeOoPp][CcIiKkSs])"
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2, 8,
    ),
    "access": ("AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": ("[0123456789abcdef]{32,}", 0, 32),
}
#: The kind of span that the character models add.
RANDOM = "random"
#: Characters that the models know (the hyphen is last, as in a class of a pattern), and the number of them.
CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
ALPHABET = len(CHARACTERS)
#: Runs that the models judge: shorter ones hold too little evidence, longer ones are judged in pieces.
SHORTEST, LONGEST = 20, 4096
#: Log-likelihood ratio from which a run counts as random: odds of about 20,000 to 1.
THRESHOLD = 10.0
#: Part of every probability that is spread evenly, so that one unseen pair decides nothing.
EVEN = 0.1


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as an array of ``start`` and ``end`` (code points) and ``found``.

    The pieces between matches give their places, since no function reports those of all matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(
        F.slice(F.split(text, pattern), F.lit(1), F.size(found)), found, lambda piece, m: F.length(piece) + F.length(m)
    )
    return F.when(F.size(found) > 0, F.zip_with(
        running_total(lengths), found,
        lambda end, m: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("found")),
    )).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,found:string>>"))


def learn_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of random to ordinary strings for every pair of neighbouring characters.

    ``samples`` has ``text`` and ``random`` (boolean); rows with a NULL in either are ignored. The
    result has 128 x 128 entries, ordered by the ASCII codes of both characters; pairs that no sample
    has are 0, and without any sample all are.
    """
    letters = F.split("text", "")
    pairs = (
        samples.where(F.col("random").isNotNull())
        .select("random", F.explode(F.zip_with(
            letters, F.slice(letters, F.lit(2), F.length("text")), lambda a, b: F.concat(a, b)
        )).alias("pair"))
        .where(F.col("pair").rlike(f"^[{CHARACTERS}]{{2}}$"))
        .groupBy("pair").agg(F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("ordinary"))
    )
    first = Window.partitionBy(F.substring("pair", 1, 1))
    chance = lambda kind: F.lit(EVEN / ALPHABET) + (1 - EVEN) * F.coalesce(
        F.try_divide(F.col(kind), F.sum(kind).over(first)), F.lit(1 / ALPHABET)
    )
    ratios = [0.0] * 128 * 128
    for pair, ratio in pairs.select("pair", F.log(chance("random") / chance("ordinary"))).collect():
        ratios[ord(pair[0]) * 128 + ord(pair[1])] = ratio
    return ratios


def labelled_samples(documents: DataFrame, texts: int = 500) -> DataFrame:
    """Samples for `learn_ratios` from a corpus: ``text`` and ``random``.

    Takes the ``texts`` distinct texts with the smallest hashes. Without what the known forms match
    they are ordinary, also written in the styles of identifiers (SomeWords, some_words). Random are
    those matches, and digests of the texts in hexadecimal (either case) and base 64.
    """
    key = F.xxhash64("text")
    last = documents.where(F.col("text").isNotNull()).select(key.alias("key")).distinct().orderBy("key").limit(texts)
    chosen = documents.select("text").where(key <= last.agg(F.max("key")).first()[0]).distinct()
    known = "|".join(pattern for pattern, _, _ in reversed(FORMS.values()))  # the last one ignores case
    plain = F.regexp_replace("text", known, " ")
    ordinary = F.array(plain, F.regexp_replace(F.initcap(plain), " ", ""), F.regexp_replace(plain, "[^A-Za-z0-9]+", "_"))
    digests = F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.sha2(F.concat(F.sha2("text", 256), i), 512))
    random = F.concat(
        digests, F.transform(digests, F.upper), F.transform(digests, lambda d: F.base64(F.unhex(d))),
        F.regexp_extract_all("text", F.lit(known), F.lit(0)),
    )
    return chosen.select(F.explode(ordinary).alias("text"), F.lit(False).alias("random")).union(
        chosen.select(F.explode(random), F.lit(True))
    )


def find_secrets(documents: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id`` and ``spans`` of every row, an array of ``start``, ``end`` and ``kind``.

    Places are in code points, the end exclusive. Spans are ordered by start, then kind: as in
    `FORMS`, those of the character models last. Each kind is sought by itself, so spans of different
    kinds can overlap, such as a hexadecimal string that is assigned to a token. ``ratios`` comes from
    `learn_ratios`. A NULL or empty text has no spans; repeated rows and ids are reported as they come.
    """
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")

    def evidence(run: Column) -> Column:
        codes = F.transform(F.split(run, ""), F.ascii)
        pairs = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: F.get(table, a * 128 + b))
        return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))

    def spans(order: int, kind: str, pattern: str, keep) -> Column:
        return F.transform(
            F.filter(matches(F.col("text"), pattern), lambda m: keep(m["found"])),
            lambda m: F.struct(m["start"], F.lit(order).alias("order"), m["end"], F.lit(kind).alias("kind")),
        )

    kinds = [
        spans(i, kind, pattern, lambda m, p=pattern, g=group, n=least: F.length(F.regexp_extract(m, p, g)) >= n)
        for i, (kind, (pattern, group, least)) in enumerate(FORMS.items())
    ]
    run = f"[{CHARACTERS}]{{{SHORTEST},{LONGEST}}}"
    kinds.append(spans(len(FORMS), RANDOM, run, lambda m: evidence(m) >= threshold))
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        F.transform(
            F.sort_array(F.concat(*kinds)), lambda s: F.struct(s["start"], s["end"], s["kind"])
        ).alias("spans"),
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
