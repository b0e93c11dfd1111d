import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from texts (ids count from 0), or from (doc_id, text) pairs."""
    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(
            [(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows], DOCUMENT)
    return build


@pytest.fixture
def corpus():
    """Invented texts with copies, shared passages, odd white space, nulls and empty texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, hot = say(60), say(25)
    texts = [" ".join(say(rng.randint(0, 150))) for _ in range(25)]
    texts += [" ".join(say(15) + passage[i:i + 35] + say(10)) for i in range(0, 30, 3)]
    texts += ["\n".join(hot + say(3)) for _ in range(30)]
    texts += [texts[3], texts[3] + " end", texts[5].upper(), "  \t " + texts[4] + " \n", None, "", " \n ", "one", "a b"]
    texts += [" ".join(["again"] * 70), " ".join(say(12) * 4), " ".join(say(4000)), "x " * 19 + "x"]
    rng.shuffle(texts)
    return texts
