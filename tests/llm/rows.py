"""Made-up documents for tests: random words, copies, near-copies and odd rows."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, label string"


def documents(n=120, seed=1):
    rng = random.Random(seed)
    words = {lang: ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(300)]
             for lang, letters in (("en", "etaoinshr"), ("xx", "zkwyvąęłż"))}
    texts = []
    for k in range(n):
        lang = "en" if k % 3 else "xx"
        base = [rng.choice(words[lang]) for _ in range(rng.randint(30, 90))]
        texts.append((" ".join(base), lang))
        if k % 8 == 0:  # near-copies, at different distances
            for _ in range(5):
                base[rng.randrange(len(base))] = "Changed"
                texts.append((" ".join(base), lang))
        if k % 10 == 0:
            texts.append(("  ".join(base).upper(), lang))
            texts.append((" ".join(base) + "\n", lang))
    texts += [(None, None), ("", "en"), (" \n\t", None), ("one", "en"), ("One two", "en"), ("one  two", "en"), ("x " * 20000, "en")]
    rng.shuffle(texts)
    rows = [(3 * k, text, lang, None if k % 11 == 0 else f"src{k % 4}", None, "clash") for k, (text, lang) in enumerate(texts)]
    return rows + rows[:2] + [(None, "a row without an id", "en", "src0", 1, None)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def smallest_reachable(ids, links):
    """The smallest id that links lead to from each id."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label
