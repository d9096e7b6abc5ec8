"""Secrets in texts, with a random forest that weeds out false positives.

Candidates are long runs of key-like characters, values of any length and make-up that
are assigned to names like password or key or follow them in a sentence, passwords in
URLs, and private keys over several lines.  The forest judges all of them by their
length and make-up, by how usual their character transitions are, by how much of them
dictionary words cover, by whether they lie in a path, and by the words beside them.
It learns from labelled findings: reviewed ones if there are any, else made-up examples of
many kinds and those candidates of the corpus whose surroundings leave no doubt.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from string import ascii_letters, digits

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, saved, text_or_empty

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
#: A name of a secret and what assigns to it, up to where the value begins.
NAMED = re.compile(r"""(?:pass|pwd|secret|token|key|credential|auth)\w{0,40}["'\]]{0,2}\s{0,8}(?:[=:]=?|=>)\s{0,8}(?:(?:bearer|basic)\s{1,3})?(?P<quote>["'])?""", re.I)
#: A secret told in a sentence, up to where it begins.
TOLD = re.compile(r"""(?:passw\w{1,8}|passphrase|passcode|pwd|secret|token|key)\s{1,3}(?:is|was|to|now)\s{0,3}:?\s{1,3}["'`]?(?=\S)""", re.I)
VALUE_END = {'"': re.compile(r'(?<!\\)"|\n'), "'": re.compile(r"(?<!\\)'|\n"), None: re.compile(r"\s")}
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[^-]+(?:-----END [A-Z ]{0,40}PRIVATE KEY-----)?")
URL_PASSWORD = re.compile(r"://[^\s:/@]*:([^\s/]+)@")
SCHEME = re.compile(r"[\w+.-]*$")
CONTEXT_CHARS = 32
#: Formats of keys that providers give out: cloud access keys, code hosting, payment and chat tokens.
KEY_FORMATS = re.compile(r"A[KS]IA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|[sr]k_live_[A-Za-z0-9]{24,}|xox[abprs]-[A-Za-z0-9-]{20,}")
SECRET_WORDS = re.compile(r"passw|passphrase|pwd|secret|token|api.?key|access.?key|private|credential|auth|bearer", re.I)
HARMLESS_WORDS = re.compile(r"commit|sha\d|md5|checksum|digest|uuid|example|sample|placeholder|http|www|phone|tel|order|card|iban", re.I)
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
PLACEHOLDER = re.compile(r"x{4,}|(.)\1{5,}|1234567|abcdef|your[_-]", re.I)
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
#: Most frequent words of the corpus that make the dictionary.
DICTIONARY_WORDS = 5000
#: Labelled findings to fit the forest on, at most.
MAX_TRAINING_FINDINGS = 20_000
TREES, DEPTH, SEED = 40, 8, 17
#: Made-up secrets, and as many look-alikes, that the forest learns from when no findings have been reviewed.
EXAMPLES = 2000
THRESHOLD = 0.5
REDACTED = "[secret]"


@dataclass
class Dictionary:
    """Frequent words and the log-probability of one character after another within them."""

    counts: dict[str, int]
    transitions: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        pairs = np.ones((128, 128))
        for word, count in self.counts.items():
            c = np.frombuffer(word.encode("ascii", "ignore"), np.uint8)
            np.add.at(pairs, (c[:-1], c[1:]), np.log1p(count))
        self.transitions = np.log(pairs / pairs.sum(1, keepdims=True))
        self.longest = max(map(len, self.counts), default=0)

    def usual(self, text: str) -> float:
        c = np.frombuffer(text.lower().encode("ascii", "ignore"), np.uint8)
        return float(self.transitions[c[:-1], c[1:]].mean()) if len(c) > 1 else 0.0

    def coverage(self, text: str) -> float:
        """Share of the text that dictionary words of four letters or more cover, longest first."""
        text, at, covered = text.lower(), 0, 0
        while at < len(text):
            size = next((n for n in range(min(self.longest, len(text) - at), 3, -1) if text[at:at + n] in self.counts), 0)
            covered += size
            at += size or 1
        return covered / max(1, len(text))


def dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> Dictionary:
    """The most frequent words of letters in all texts, counted in each partition first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            seen: Counter[str] = Counter()
            for t in x["text"]:
                seen.update(t.lower().split())
            words = [w for w in seen if w.isalpha() and len(w) > 1]
            if words:
                yield pd.DataFrame({"word": words, "n": [seen[w] for w in words]})
    top = (docs.select(text_or_empty().alias("text")).mapInPandas(count, "word string, n bigint")
           .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).collect())
    return Dictionary({r["word"]: r["n"] for r in top})


def _spans(text: str) -> dict[tuple[int, int], int | None]:
    """Start and end of each candidate, and for a password in a URL where the URL's address begins.

    Each character is looked at a bounded number of times: an unquoted value ends where
    the next name of a secret in it begins.
    """
    whole = [m.span() for m in PRIVATE_KEY.finditer(text)]
    out: dict[tuple[int, int], int | None] = {
        m.span(): None for m in CANDIDATE.finditer(text)
        if any(map(str.isdigit, m.group())) or ASSIGNED.search(text, max(0, m.start() - 4), m.start())}
    names = sorted([(m.start(), m.end(), m["quote"]) for m in NAMED.finditer(text)]
                   + [(m.start(), m.end(), None) for m in TOLD.finditer(text)])
    following = [begin for begin, *_ in names[1:]] + [len(text)]
    for (_, start, quote), limit in zip(names, following, strict=False):
        upto = max(limit, start) if quote is None else len(text)
        stop = VALUE_END[quote].search(text, start, upto)
        end = stop.start() if stop else upto
        if quote is None:
            end = start + len(text[start:end].rstrip("\"'`.,;&?"))
        if end > start:
            out.setdefault((start, end))
    out |= {m.span(1): m.start() for m in URL_PASSWORD.finditer(text)}
    if whole:
        inside = np.zeros(len(text) + 1, bool)
        for start, end in whole:
            inside[start:end] = True
        out = {span: url for span, url in out.items() if not inside[span[0]]} | dict.fromkeys(whole)
    return out


def _label(value: str, before: str, coverage: float) -> int | None:
    """1 for a certain secret, 0 for a certain false positive, else nothing."""
    if PLACEHOLDER.search(value) or UUID.fullmatch(value):
        return 0
    if KEY_FORMATS.fullmatch(value) or PRIVATE_KEY.match(value):
        return 1
    numerals = sum(c.isdigit() for c in value)
    if SECRET_WORDS.search(before[-24:]) and (ASSIGNED.search(before) or TOLD.search(before + "x")):
        return 1 if numerals >= 2 or numerals and coverage <= 0.6 and len(value) < 12 else None
    if not numerals or coverage > 0.6 or value.count("/") > 1 or HARMLESS_WORDS.search(before) or numerals > 0.9 * len(value):
        return 0
    return None


def _finding(text: str, start: int, end: int, url: int | None, known: Dictionary) -> tuple:
    value, before, after = text[start:end], text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    if url is not None:
        # its place says that it is a password, as a name would; the address around it says nothing
        before, after = SCHEME.sub("", text[max(0, url - CONTEXT_CHARS):url]) + "password=\"", ""
    n = len(value)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    share = Counter(kinds)
    chars = np.array(list(Counter(value).values())) / n
    coverage = known.coverage(value)
    return start, n, [
        float(n), share["d"] / n, share["u"] / n, share["l"] / n, sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        float(-(chars * np.log2(chars)).sum()), known.usual(value), coverage,
        float(value.count("/") + before[-1:].count("/") + before.count("://")),
        float(bool(ASSIGNED.search(before))), float(bool(SECRET_WORDS.search(before))),
        float(bool(ASSIGNED.search(before) and SECRET_WORDS.search(before[-24:]))), float(bool(TOLD.search(before + "x"))),
        float(before[-1:] in ("'", '"', "`")), float(len(value.split())),
        float(bool(KEY_FORMATS.fullmatch(value) or PRIVATE_KEY.match(value))),
        float(bool(PLACEHOLDER.search(value) or UUID.fullmatch(value))),
        float(bool(HARMLESS_WORDS.search(before) or HARMLESS_WORDS.search(after))), known.coverage(before + after),
    ], _label(value, before, coverage)


def examples(known: Dictionary, count: int = EXAMPLES) -> list[tuple[list[float], float]]:
    """Features and labels of made-up findings: keys and passwords in many settings, and what only looks like them."""
    rng = random.Random(SEED)
    words = [w for w in known.counts if len(w) > 3 and w.isascii()] or ["correct", "horse", "battery", "staple", "summer"]

    def some(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(low, high)))

    def word() -> str:
        return rng.choice(words)
    alnum, hexa = ascii_letters + digits, "0123456789abcdef"
    passwords = (lambda: some(alnum + "!@#$%&*-_", 6, 20), lambda: word() + word(), lambda: word().title() + some(digits, 1, 4) + rng.choice("!?#"),
                 lambda: some(ascii_letters, 8, 24), lambda: some(hexa, 24, 64), lambda: some(alnum + "+/", 20, 88), lambda: word() + some(digits, 1, 3))
    names = ("password", "passwd", "db_password", "secret", "client_secret", "api_key", "auth_token", "access_token", "private_key", "PWD", "token")
    settings = ('{n} = "{v}"', "{n}={v}", "{n}: {v}", "'{n}': '{v}'", "export {n}={v}", '"{n}": "{v}",', "{w} {n}={v}&{w}=1")
    told = ("the password is {v}", "{w} {w} passphrase is {v} {w}", "your new password is: {v}", "the token was {v} {w}")
    harmless = (
        lambda: (f"commit {(v := some(hexa, 40, 40))} {word()}", v), lambda: (f"sha256: {(v := some(hexa, 64, 64))}", v),
        lambda: (f"{word()} {(v := '-'.join(some(hexa, k, k) for k in (8, 4, 4, 4, 12)))}", v),
        lambda: (f"order {(v := some(digits, 12, 16))}", v), lambda: (f"see /{word()}/{(v := word() + '-' + word() + some(digits, 1, 4))}/{word()}", v),
        lambda: (f"{rng.choice(names)} = \"{(v := rng.choice(['your_' + word(), 'xxxxxxxx', 'changeme-xxxx', '12345678', 'your-key-here']))}\"", v),
        lambda: (f"the {rng.choice(['password', 'token', 'key'])} is {(v := word())} {word()}", v),
        lambda: (f"{rng.choice(['key', 'token', 'author', 'keyword', 'monkey'])}: {(v := word())}", v),
        lambda: (f"{word()} {(v := word() + '_' + word() + some(digits, 1, 2))} {word()}", v),
        lambda: (f"key takeaways: {(v := word())} {word()} {word()}", v))
    out = []
    for k in range(count):
        value, url = passwords[k % len(passwords)](), k % 12 == 6
        if url:
            value = rng.choice([value, word(), some(ascii_letters, 4, 8)]).translate({ord(c): "-" for c in "/@ "})
            text = f"{rng.choice(['https', 'postgres', 'ftp'])}://{word()}:{value}@{word()}.{word()}/{word()}"
        elif k % 12 == 0:
            body = "\n".join(some(alnum + "+/", 64, 64) for _ in range(rng.randint(3, 25)))
            text = value = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
        elif k % 4 == 1 and value not in words and not value.islower():
            text = rng.choice(told).format(v=value, w=word())
        else:
            text = rng.choice(settings).format(n=rng.choice(names), v=value, w=word())
        for label, (around, own) in ((1.0, (text, value)), (0.0, harmless[k % len(harmless)]())):
            around = f"{word()} {word()}\n{around}\n"
            start = around.rindex(f":{own}@") + 1 if url and label else around.rindex(own)
            out.append((_finding(around, start, start + len(own), around.index("://") if url and label else None, known)[2], label))
    return out


def candidates(docs: DataFrame, known: Dictionary) -> DataFrame:
    """Rows (doc_id, text_hash, start, length, features, label); ``start`` counts characters from 0.

    A run without digits is a candidate only if it is assigned to something.  A
    candidate can lie in another one.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            rows = [(doc_id, text_hash, *_finding(text, start, end, url, known))
                    for doc_id, text_hash, text in zip(x["doc_id"].astype("Int64"), x["text_hash"], x["text"], strict=True)
                    for (start, end), url in _spans(text).items()]
            out = pd.DataFrame(rows, columns=["doc_id", "text_hash", "start", "length", "features", "label"])
            yield out.astype({"doc_id": "Int64", "label": "Int64"})
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        text_or_empty().alias("text"))
            .mapInPandas(run, "doc_id bigint, text_hash bigint, start bigint, length bigint, "
                              "features array<double>, label bigint"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = THRESHOLD,
                 max_training_findings: int = MAX_TRAINING_FINDINGS) -> DataFrame:
    """Rows (doc_id, text_hash, start, length, score, is_secret), one per candidate.

    ``labelled`` may hold reviewed findings as rows (doc_id, start, label), which are then
    all that the forest learns from.  Without it made-up examples and the candidates
    that leave no doubt are the labelled ones.  At most ``max_training_findings`` of each
    label are taken from the corpus.  The forest scores every candidate.  If only one
    label occurs among reviewed findings, it is their score and the rest score 0.5.
    Null and empty texts have no candidates; repeated rows have the same ones each.
    """
    known = dictionary(docs)
    found = saved(candidates(docs, known), "candidates")
    if labelled is not None:
        found = found.drop("label").join(labelled.select("doc_id", "start", F.col("label").cast("bigint").alias("label"))
                                         .dropDuplicates(["doc_id", "start"]), ["doc_id", "start"], "left")
    order = F.xxhash64("doc_id", "start")
    zero, one = (found.where(F.col("label") == k).orderBy(order, "doc_id", "start", "length").limit(max_training_findings)
                 .select("features", F.col("label").cast("double").alias("label")) for k in (0, 1))
    training = zero.union(one)
    if labelled is None:
        training = training.union(docs.sparkSession.createDataFrame(examples(known), "features array<double>, label double"))
    training = saved(training.select(array_to_vector("features").alias("features"), "label"), "labelled-findings")
    if training.select("label").distinct().count() < 2:
        scored = found.withColumn("score", F.coalesce(F.col("label").cast("double"), F.lit(0.5)))
    else:
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(training)
        scored = (forest.transform(found.withColumn("features", array_to_vector("features")))
                  .withColumn("score", vector_to_array("probability")[1]))
    return scored.select("doc_id", "text_hash", "start", "length", "score",
                         (F.col("score") >= threshold).alias("is_secret"))


FOUND_COLUMNS = ("n_candidates", "n_secrets", "secrets")


def secrets_by_document(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Each row of ``docs`` with n_candidates, n_secrets and secrets, an array of (start, length, score).

    Columns of ``docs`` with these names are replaced.  A document without candidates has 0, 0 and no secrets.
    """
    per_text = found.groupBy(F.col("doc_id").alias("in_id"), F.col("text_hash").alias("in_hash")).agg(
        F.count("*").alias("n_candidates"), F.count_if("is_secret").alias("n_secrets"),
        F.sort_array(F.collect_set(F.expr("if(is_secret, struct(start, length, score), null)"))).alias("secrets"))
    # hashed before the join, so that texts are not shuffled for it; no column has so long a name
    key = max(docs.columns, key=len) + "_hash"
    docs, columns = docs.select("*", F.xxhash64("text").alias(key)), docs.columns
    same = docs["doc_id"].eqNullSafe(per_text["in_id"]) & (docs[key] == per_text["in_hash"])
    none = F.expr("cast(array() as array<struct<start: bigint, length: bigint, score: double>>)")
    return docs.join(per_text, same, "left").select(
        *[docs[c] for c in columns if c not in FOUND_COLUMNS],
        *[F.coalesce(per_text[c], F.lit(0)).alias(c) for c in FOUND_COLUMNS[:2]],
        F.coalesce(per_text["secrets"], none).alias("secrets"))


def redacted(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a mark and ``n_chars`` brought up to date.

    Secrets that overlap get one mark.
    """
    # the other columns travel as one, so that none of their names can clash
    others = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    rows = secrets_by_document(docs.select("doc_id", "text", others.alias("row")), found)
    # done: the new text up to the character at which the rest begins
    text = F.when(F.col("n_secrets") == 0, F.col("text")).otherwise(F.expr(f"""aggregate(
        secrets, struct('' as done, 0L as rest),
        (a, s) -> struct(if(s.start < a.rest, a.done, concat(a.done, substring(text, int(a.rest + 1), int(s.start - a.rest)),
                                                             '{REDACTED}')) as done,
                         greatest(a.rest, s.start + s.length) as rest),
        a -> concat(a.done, substring(text, int(a.rest + 1))))"""))
    now = {"text": text}
    if "n_chars" in docs.columns:
        now["n_chars"] = F.when(F.col("n_secrets") > 0, F.char_length(text).cast("bigint")).otherwise(F.col("row.n_chars"))
    return rows.select(*[(now[c] if c in now else F.col("row")[c]).alias(c) for c in docs.columns])


def secrets_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets found in each of all documents."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return secrets_by_document(docs, find_secrets(docs)).select("doc_id", *FOUND_COLUMNS)
