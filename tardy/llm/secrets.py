"""Credentials in texts: fixed rules, and a small character network for the rest.

The rules find assignments, access keys and long hexadecimal strings.  Every
other candidate (a run of key-like characters with a digit) is judged by a
convolutional network over the characters of the candidate and around it, in
overlapping windows.  The network is trained on labelled findings: the values
that the rules confirm, against candidates of kinds known to be harmless.
Made-up keys and identifiers join both.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.staging import stage
from tardy.session import ship_package
from tardy.tables import table_path

KINDS = ("assign", "access", "hex", "network")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
DIGIT = re.compile(r"[0-9]")
KEY_CHARS = re.compile(r"[A-Za-z0-9+/_.=:@-]*")
KEY_BEFORE = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=:@-")
REDRAWN = 3  # times that each credential serves with other characters
KEY_ALPHABET = string.ascii_letters + string.digits
KEY_ALPHABETS = (KEY_ALPHABET, KEY_ALPHABET, string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
                 KEY_ALPHABET + "+/", KEY_ALPHABET + "-_")
GENERATED = 3000  # made-up keys to learn from, and as many identifiers that look like keys
SYLLABLES = "ba co den fi gor ha jin ker lo mar net or pex qua ris sto tu ver wyn zip".split()
EMBEDDED = "base64,"  # what follows is an image or the like within a text
MIN_CANDIDATE = 12
# Whole candidates that are no credentials: mail addresses, dates and times, IP addresses, and
# links.  None may hold a long part that mixes letters and digits, as a key does.
HARMLESS = re.compile(
    r"""(?:mailto:)?[a-z0-9_.+-]+@[a-z0-9-]+(?:\.[a-z0-9-]+)+\.?
      | [0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T_-]?[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9:]+)?)?\.?
      | [0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?\.?
      | (?:https?:)?(?://)?(?:[a-z0-9-]+\.)+[a-z]{2,}(?::[0-9]{1,5})?(?:/[a-z0-9_.=/-]*)?""", re.I | re.A | re.X)
KEY_LIKE = re.compile(r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{12,}|[0-9]{12,}")

# The network sees windows of a candidate: characters before and from the start of each window.
BEFORE, INSIDE, AFTER = 24, 40, 8
STEP = 20  # between windows; every 44 characters lie whole in one
TRAINING_WINDOWS = 8  # of one finding at most
MAX_FINDINGS = 3000  # training sample of each label, by hash order
MIN_RECALL = 0.98

SPANS = "array<struct<kind: int, start: int, stop: int, context: string>>"


def rule_findings(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, stop) of what the rules find, leftmost and non-overlapping for each kind."""
    found = [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(1, *m.span()) for m in ACCESS.finditer(text)]
    found += [(2, *m.span()) for m in HEX.finditer(text)]
    return found


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Runs of key-like characters that are long enough and hold a digit."""
    end = 0
    while digit := DIGIT.search(text, end):
        start, end = digit.start(), KEY_CHARS.match(text, digit.start()).end()
        while start and text[start - 1] in KEY_BEFORE:
            start -= 1
        if end - start >= MIN_CANDIDATE and not text.endswith(EMBEDDED, 0, start):
            yield start, end


def findings(text: str) -> list[dict]:
    """Rule findings and further candidates (kind 3) with their surroundings.

    ``context`` starts ``BEFORE`` characters before the value, which for an
    assignment comes after the keyword.
    """
    found = rule_findings(text)
    taken = sorted((start, stop) for _, start, stop in found)
    starts = [start for start, _ in taken]
    reach = list(accumulate((stop for _, stop in taken), max, initial=0))
    # A candidate is free if all findings that start before its end also end before its start.
    found += [(3, a, b) for a, b in candidates(text) if reach[bisect_left(starts, b)] <= a]
    listed = []
    for kind, a, b in sorted(found, key=lambda f: (f[1], f[0])):
        value = ASSIGN.match(text, a).start(2) if kind == 0 else a
        listed.append({"kind": kind, "start": a, "stop": b,
                       "context": text[max(value - BEFORE, 0):value].rjust(BEFORE) + text[value:b + AFTER]})
    return listed


def windows(context: str) -> list[str]:
    """Overlapping parts of a context that together show the whole candidate."""
    last = max(len(context) - BEFORE - INSIDE, 0)
    return [context[at:at + BEFORE + INSIDE] for at in range(0, last + STEP, STEP)]


def example(kind: int, value: str) -> bool | None:
    """Whether a value is a credential (by a rule) or harmless; None if neither is known."""
    if kind < 3:
        return True if len(value) >= MIN_CANDIDATE and DIGIT.search(value) else None
    return False if HARMLESS.fullmatch(value) and not KEY_LIKE.search(value) else None


def encode(contexts: list[str]) -> np.ndarray:
    """Characters as numbers below 128; all others share 127, padding is 0."""
    rows = [c.encode("ascii", "replace").ljust(BEFORE + INSIDE, b"\0") for c in contexts]
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, BEFORE + INSIDE) & 127


class CharacterNetwork:
    """Character vectors, one convolution with max pooling, and a logistic output."""

    WIDTH, VECTOR, FILTERS = 5, 8, 24

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.rng = rng
        self.weights = {
            "chars": rng.normal(0, 0.5, (128, self.VECTOR)),
            "filters": rng.normal(0, 0.2, (self.WIDTH * self.VECTOR, self.FILTERS)),
            "bias": np.zeros(self.FILTERS), "out": rng.normal(0, 0.2, self.FILTERS), "offset": np.zeros(1)}
        self.scale, self.shift, self.threshold = 1.0, 0.0, 1.0

    def _forward(self, x: np.ndarray):
        vectors = self.weights["chars"][x]
        n = x.shape[1] - self.WIDTH + 1
        windows = np.concatenate([vectors[:, k:k + n] for k in range(self.WIDTH)], axis=2)
        response = windows @ self.weights["filters"] + self.weights["bias"]
        best = response.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(response, best[:, None], 1)[:, 0], 0)
        return windows, best, pooled, pooled @ self.weights["out"] + self.weights["offset"]

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        windows, best, pooled, logit = self._forward(x)
        error = (1 / (1 + np.exp(-logit)) - y) / len(y)
        back = error[:, None] * self.weights["out"] * (pooled > 0)
        picked = np.take_along_axis(windows, best[:, :, None], 1)  # example, filter, input
        chars = np.zeros_like(self.weights["chars"])
        inputs = back[:, :, None] * self.weights["filters"].T
        for k in range(self.WIDTH):
            at = np.take_along_axis(x, best + k, 1)
            np.add.at(chars, at, inputs[:, :, k * self.VECTOR:(k + 1) * self.VECTOR])
        return {"chars": chars, "filters": np.einsum("nf,nfi->if", back, picked), "bias": back.sum(0),
                "out": pooled.T @ error, "offset": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.01) -> None:
        """Train on four fifths of the rows; calibrate and set the threshold on the rest."""
        order = self.rng.permutation(len(y))
        held, order = order[:len(y) // 5], order[len(y) // 5:]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = self.rng.permutation(order)
            for at in range(0, len(order), batch):
                rows, step = order[at:at + batch], step + 1
                for k, g in self._gradients(x[rows], y[rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        self._calibrate(self._forward(x[held])[3], y[held])

    def _calibrate(self, logit: np.ndarray, y: np.ndarray) -> None:
        """Fit a logistic curve to held-out logits, then take a threshold, one half at most, that keeps recall."""
        for _ in range(500):
            error = 1 / (1 + np.exp(-(self.scale * logit + self.shift))) - y
            self.scale -= 0.1 * float((error * logit).mean() + 0.01 * (self.scale - 1))
            self.shift -= 0.1 * float(error.mean())
        true = np.sort(self._probability(logit)[y == 1])
        self.threshold = min(float(true[int((1 - MIN_RECALL) * len(true))]), 0.5) if len(true) else 1.0

    def _probability(self, logit: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * logit + self.shift)))

    def probability(self, contexts: list[str]) -> np.ndarray:
        """Calibrated probability that each candidate is a credential: that of its likeliest window."""
        best = np.zeros(len(contexts))
        parts = ((n, part) for n, context in enumerate(contexts) for part in windows(context))
        while some := list(islice(parts, 1024)):
            owners, shown = zip(*some)
            np.maximum.at(best, list(owners), self._probability(self._forward(encode(list(shown)))[3]))
        return best


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()),
                               ("context", pa.string())]))
    for batch in batches:
        found = [findings(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled contexts, cut to the windows that training uses."""
    for batch in batches:
        docs, secrets, contexts = [], [], []
        for doc, found in zip(batch.column("doc_id").to_pylist(), batch.column("found").to_pylist()):
            for f in found or ():
                size = len(f["context"]) - BEFORE
                # The context ends up to AFTER characters behind the value.
                value = KEY_CHARS.match(f["context"], BEFORE, BEFORE + size)[0]
                secret = example(f["kind"], value)
                if secret is not None:
                    docs.append(doc)
                    secrets.append(secret)
                    contexts.append(f["context"][:BEFORE + INSIDE + STEP * (TRAINING_WINDOWS - 1)])
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(secrets, pa.bool_()),
                                          pa.array(contexts, pa.string())], ["doc_id", "secret", "context"])


def redrawn(context: str, rng: random.Random) -> str:
    """A context whose value has other letters and digits, as keys of other makers do."""
    end = KEY_CHARS.match(context, BEFORE).end()
    value = "".join(rng.choice(KEY_ALPHABET) if c.isalnum() else c for c in context[BEFORE:end])
    return context[:BEFORE] + value + context[end:]


def made_up_identifier(rng: random.Random) -> str:
    """Something that mixes letters and digits but opens nothing: ids, links, file names, numbers."""
    def word() -> str:
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    def drawn(size: int, chars: str = string.digits) -> str:
        return "".join(rng.choices(chars, k=size))

    version = ".".join(drawn(rng.randint(1, 2)) for _ in range(rng.randint(2, 3)))
    year, month = rng.randint(1990, 2035), rng.randint(1, 12)
    host = f"{rng.choice(['', 'www.', f'{word()}.'])}{word()}.{rng.choice(['org', 'com', 'net', 'io', 'de'])}"
    kind = rng.randrange(9)
    if kind < 2:
        chars = "0123456789abcdef" if rng.random() < 0.8 else "0123456789ABCDEF"
        return "-".join(drawn(size, chars) for size in (8, 4, 4, 4, 12))
    if kind == 2:
        return (f"{rng.choice(['https://', 'http://', ''])}{host}/{word()}/{year % 100:02}{month:02}.{drawn(5)}"
                f"{rng.choice(['', f'v{rng.randint(1, 9)}', '.pdf'])}")
    if kind == 3:
        system = rng.choice(["linux", "darwin", "windows", "win", "macos", "any", "src"])
        chip = rng.choice(["x86_64", "amd64", "arm64", "i686", "aarch64", "py3", "noarch"])
        return f"{word()}{rng.choice('-_')}{version}-{system}-{chip}.{rng.choice(['tar.gz', 'zip', 'whl', 'deb', 'tar.xz', 'rpm'])}"
    if kind == 4:
        return f"{'/'.join(word() for _ in range(rng.randint(1, 5)))}/{word()}_{year}-{month:02}-{drawn(2)}.{rng.choice(['csv', 'png', 'json', 'txt'])}"
    if kind == 5:
        return f"https://{host}/{'/'.join(word() for _ in range(rng.randint(1, 4)))}/{drawn(rng.randint(1, 9))}{rng.choice(['', '-' + word(), '.html'])}"
    if kind == 6:
        return (f"{drawn(rng.randint(2, 4), string.ascii_uppercase)}{rng.choice('_-')}{year}{month:02}{drawn(2)}"
                f"{rng.choice('_-')}{drawn(rng.randint(4, 6))}{rng.choice(['', '.jpg', '.JPG', '.mp4', '.pdf'])}")
    return rng.choice(["-", ".", "", ""]).join(drawn(4) for _ in range(rng.randint(3, 5)))


def made_up_key(rng: random.Random) -> str:
    value = "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.choice([rng.randint(16, 24), rng.randint(20, 64)])))
    return value if DIGIT.search(value) else value[:-1] + "7"


def generated(contexts: list[str], rng: random.Random) -> Iterator[tuple[str, bool]]:
    """Made-up keys and identifiers in surroundings taken from ``contexts``, in made-up ones, in links, or alone."""
    def words() -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(4))

    for n in range(2 * GENERATED):
        around, is_key = rng.choice(contexts), bool(n % 2)
        before = [around[:BEFORE], "", words() + rng.choice([" ", ": ", " (", ' "', "\n", ". "])]
        before += [f"{made_up_identifier(rng)}/"] * is_key
        after = [around[KEY_CHARS.match(around, BEFORE).end():], "", rng.choice([" ", ", ", ") ", '" ', "\n"]) + words()]
        value = made_up_key(rng) if is_key else made_up_identifier(rng)
        yield rng.choice(before)[-BEFORE:].rjust(BEFORE) + value + rng.choice(after)[:AFTER], is_key


def fitted(contexts: list[str], secret: list[bool]) -> CharacterNetwork | None:
    """A network fitted to labelled contexts; None without enough of both labels."""
    if len(secret) < 20 or all(secret) or not any(secret):
        return None
    # The rules know few alphabets: every credential also serves with characters drawn anew.
    rng = random.Random(5)
    examples = list(zip(contexts, secret))
    examples += [(redrawn(context, rng), True) for context, label in examples if label for _ in range(REDRAWN)]
    # Few corpora hold all kinds of identifiers, so made-up ones show what is no credential.
    examples += generated(contexts, rng)
    x, y = [], []
    for context, label in examples:
        # Either label also comes without what stands around it, keywords included.
        for shown in (context, " " * BEFORE + KEY_CHARS.match(context, BEFORE)[0]):
            parts = windows(shown)
            x += parts
            y += [float(label)] * len(parts)
    network = CharacterNetwork()
    network.fit(encode(x), np.array(y))
    return network


def train(found: DataFrame, most: int = MAX_FINDINGS) -> CharacterNetwork | None:
    """A network fitted to at most ``most`` findings of the rules and as many harmless candidates.

    Returns None where the corpus lacks either; then only the rules apply.
    """
    known = found.mapInArrow(_examples, "doc_id bigint, secret boolean, context string")
    place = F.xxhash64("doc_id", "context")
    rows = [r for label in (True, False) for r in
            known.where(F.col("secret") == label).orderBy(place, "context").limit(most).collect()]
    return fitted([r["context"] for r in rows], [r["secret"] for r in rows])


def accepted(found: list[dict], network: CharacterNetwork | None) -> list[dict]:
    """Findings of the rules and the candidates that the network takes for credentials."""
    open_ = [f for f in found if f["kind"] == 3]
    sure = network.probability([f["context"] for f in open_]) >= network.threshold if network and open_ else ()
    added = {(f["start"], f["stop"]) for f, yes in zip(open_, sure) if yes}
    return [f for f in found if f["kind"] < 3 or (f["start"], f["stop"]) in added]


def _judge(network: CharacterNetwork | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [accepted(f, network) if f else [] for f in batch.column("found").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, batch.schema.field("found").type)], ["doc_id", "found"])
    return run


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` of every document: kind, start and stop of each credential.

    Kinds number ``KINDS``; places count code points.  Null and empty texts
    hold none.  Each row is judged by itself, so repeated rows get equal results.
    """
    ship_package(docs.sparkSession)
    found = stage(docs.select("doc_id", "text").mapInArrow(_find, f"doc_id bigint, found {SPANS}"), "secrets")
    return found.mapInArrow(_judge(train(found)), found.schema)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mark``; other columns stay."""
    ship_package(docs.sparkSession)
    found = stage(docs.select("doc_id", "text").mapInArrow(_find, f"doc_id bigint, found {SPANS}"), "secrets")
    network = train(found)

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        parts, at = [], 0
        for f in accepted(findings(text), network):
            if f["stop"] > at:
                parts += [text[at:f["start"]], mark] if f["start"] >= at else []
                at = f["stop"]
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.array([clean(t.as_py()) for t in batch.column("text")], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", column)

    return docs.mapInArrow(run, docs.schema)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: credentials by kind, a digest of those the rules find, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    rules = F.filter("found", lambda f: f["kind"] < 3)

    def listed(found):
        return F.array_join(F.transform(found, lambda f: F.concat_ws(
            ":", F.get(names, f["kind"]), f["start"].cast("string"), f["stop"].cast("string"))), ",")

    def number(kind: int):
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")

    return find_secrets(docs).select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(listed(rules), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
