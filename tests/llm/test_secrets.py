"""The secret network by kind of text, and time on texts full of findings.  All credentials are made up for the test."""

import random
import string
import time
import uuid

import pytest

from tardy.llm.secrets import accepted, findings, fitted

ALPHABET = string.ascii_letters + string.digits
WORDS = "library search engine paper archive photo network server kernel module graph vector report summer".split()


def drawn(rng, size, chars=ALPHABET):
    return "".join(rng.choices(chars, k=size))


HARMLESS = {
    "uuid": lambda rng: str(uuid.UUID(int=rng.getrandbits(128), version=4)),
    "paper": lambda rng: f"https://arxiv.org/abs/{rng.randint(1001, 2412)}.{rng.randint(10000, 99999)}",
    "archive": lambda rng: f"lib{rng.choice(WORDS)}-{rng.randint(0, 9)}.{rng.randint(0, 20)}.3-linux-x86_64.tar.gz",
    "image": lambda rng: f"data:image/png;base64,{drawn(rng, 400, ALPHABET + '+/')}",
    "photo": lambda rng: f"IMG_20{rng.randint(10, 24)}0{rng.randint(1, 9)}12_{drawn(rng, 6, string.digits)}.jpg",
}
KEYS = {
    "20 characters": lambda rng: drawn(rng, 20), "40 characters": lambda rng: drawn(rng, 40, ALPHABET + "+/"),
    "in a link": lambda rng: f"https://files.example.com/reports/of/all/years/{drawn(rng, 36)}",
}


@pytest.fixture(scope="module")
def network():
    rng = random.Random(1)
    values = [(drawn(rng, 40, "0123456789abcdef"), True) for _ in range(150)] + [
        (f"user.{i}@mail.example.com", False) for i in range(150)]
    return fitted([f"{'some text before it ':>24}{value} and more" for value, _ in values], [label for _, label in values])


def share_found(network, kind):
    rng = random.Random(2)
    texts = [rng.choice(["see {} for more", "The value is {}.", "({})", "{}"]).format(kind(rng)) for _ in range(200)]
    return sum(any(f["kind"] == 3 for f in accepted(findings(t), network)) for t in texts) / len(texts)


@pytest.mark.parametrize("kind", HARMLESS)
def test_identifiers_are_left_alone(network, kind):
    assert share_found(network, HARMLESS[kind]) <= 0.02


@pytest.mark.parametrize("kind", KEYS)
def test_random_keys_are_found(network, kind):
    assert share_found(network, KEYS[kind]) >= 0.9


def test_time_grows_with_the_findings():
    def seconds(n):
        text = " ".join(f"{i:032x} word{i:012}" for i in range(n))
        start = time.process_time()
        assert len(findings(text)) == 2 * n
        return time.process_time() - start

    assert min(seconds(16_000) for _ in range(2)) < 8 * seconds(4_000)
