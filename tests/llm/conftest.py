import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, or from (id, text) or (id, text, source) rows."""
    def build(*rows):
        full = [(i, r, "a") if r is None or isinstance(r, str) else (*r, "a")[:3] for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in full], SCHEMA)
    return build


@pytest.fixture
def prose():
    """Made-up text of ``n`` words; equal seeds give equal texts."""
    import random

    def write(seed, n=120):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n))
    return write
