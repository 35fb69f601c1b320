"""Small corpora made up for the tests, with odd rows: nulls, empty and long texts, repeats."""

import random


def sentences(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["an", "the", "or", "ti", "sh", "é", "wo"], k=draw.randint(1, 3)))
                    for _ in range(words))


def documents(spark):
    """Columns m, kept and node clash with names that the operators use inside."""
    base = sentences(1, 120)
    words = base.split()
    near = " ".join(words[:60] + ["changed"] + words[61:])
    far = " ".join(words[:60]) + " " + sentences(9, 60)
    rows = [(1, base), (2, base), (3, near), (4, far), (5, None), (6, ""), (7, "One"), (8, "one"),
            (9, " \n\t "), (10, sentences(3, 6000)), (11, "a  b\n\n c<|endoftext|>  d"), (11, "a  b\n\n c<|endoftext|>  d"),
            (12, "x" * 5000), *((20 + i, sentences(50 + i, 40 + i)) for i in range(40))]
    return spark.createDataFrame(
        [(i, t, "en" if i % 3 else None, "web", 0, True, "n") for i, t in rows],
        "doc_id long, text string, lang string, source string, m int, kept boolean, node string")
