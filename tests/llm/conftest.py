import random

import pytest

SYLLABLES = "ba ce di fo gu ha le mi no pu ra se ti vo xu ya".split()


def prose(seed: int, n: int) -> str:
    """``n`` made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="session")
def texts(spark):
    """Made-up documents: copies, near copies, empty, null, very long and repeated rows, and an extra column."""
    base = [prose(seed, 60) for seed in range(12)]
    near = [f"{base[0]} one more", f"{base[0]} one more and another", f"zz {base[1]}", base[2].upper(), base[3]]
    odd = ["", None, "   ", "two words", "Two  words", prose(99, 30_000), "é" * 40]
    rows = [(i, text, "x") for i, text in enumerate(base + near + odd)]
    return [*rows, rows[3], (None, base[5], "x"), (None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, component_id string").repartition(3)
