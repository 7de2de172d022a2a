"""Small tables for the tests. All texts are made up here, odd and damaged ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def corpus(seed: int = 5, documents: int = 60) -> list[tuple]:
    """Invented documents: copies, near copies, shared passages, and texts that are null,
    empty, blank or very long. The last column's name clashes with names that operators use."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)]
    sentence = lambda n: " ".join(rng.choices(words, k=n))
    passage, texts = sentence(60), []
    for _ in range(documents):
        kind = rng.random()
        if texts and kind < 0.15:
            texts.append(rng.choice(texts))
        elif texts and kind < 0.4:
            near = rng.choice(texts).split(" ")
            near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        elif kind < 0.6:
            texts.append(f"{sentence(20)} {passage}\n{sentence(20)}")
        else:
            texts.append(sentence(rng.randint(1, 150)))
    texts += [None, "", " \t\n", "é" * 300, "word", "a b", "x " * 5000, "ÄÖ <|endoftext|> \x00 日本語"]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "b", "B", None]), None, "clash") for i, t in enumerate(texts)]
    return rows + rows[3:5]
