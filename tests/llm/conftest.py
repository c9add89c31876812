import os
import random

import pytest

WORDS = ("the river ran past old mills and new barns while nine geese slept near a quiet bridge "
         "over cold water under pale stars until dawn broke with rain on tin roofs").split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + (str(rng.randrange(90)) if rng.random() < 0.5 else "") for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: copies, near copies, shared passages, empty, null, very long and odd characters."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randrange(8, 160)) for _ in range(40)]
    out = list(base)
    for t in base[:12]:
        words = t.split()
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            out.append(" ".join(changed))
    passage = sentence(rng, 30)
    out += [sentence(rng, 20) + " " + passage + "\n" + sentence(rng, 25) for _ in range(6)]
    out += base[:5] + ["  " + base[0].replace(" ", "\n") + "\t", None, "", " \n\t ", None, "x", "x", "é" * 70, "é" * 71,
                       "one two", "one two", "One  TWO", "a\x00b  c", "\x1c odd   spaces here", "🙂 " * 40, sentence(rng, 9000), "word " * 3000]
    rng.shuffle(out)
    return out


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as a table with other columns whose names the operators use inside."""
    rows = [(3 * i, t, "en" if i % 2 else None, "big" if i % 3 else ("small" if i % 2 else None), i, i, "x")
            for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key long, tokens string").repartition(5)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
