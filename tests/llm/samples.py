"""Small made-up texts with the odd cases that the corpus operators must survive."""

import random


DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

ODD_TEXTS = [None, "", " ", "\n\t \n", "word", "it's we'll 'tis  x\n\n y", "é中　 ½ßÅ😀-.", "a" * 3000,
             "<|endoftext|> is plain text here", "tail  ", "the the the\nthe the the\nthe the the"]


def documents(spark, texts, first_id=1):
    rows = [(first_id + k, text, "en", "made-up", len(text or "")) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def made_up_words(n, seed=1, choices=4000):
    """``n`` random words from a made-up vocabulary."""
    rng = random.Random(seed)
    letters = str.maketrans("0123456789", "ghijklmnop")
    return ["w" + format(rng.randrange(choices), "x").translate(letters) for _ in range(n)]
