"""Made-up texts for the corpus operators' tests."""

import random


def sentence(rng, count, pool="ka lo mi ter san bel or un vi del pra so ne gul fa ri"):
    """Invented words, so that nothing repeats by chance."""
    return " ".join("".join(rng.choice(pool.split()) for _ in range(rng.randint(1, 4))) for _ in range(count))


def corpus(seed, count, words=60):
    rng = random.Random(seed)
    return [sentence(rng, words) for _ in range(count)]


ODD_TEXTS = [None, "", "   \n\t", "one", "ONE two", "ünï çødé ß 漢字 🎈", "a\u0000b", "x" * 50_000]
