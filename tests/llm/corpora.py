"""Synthetic text generators for the corpus tests."""

from random import Random

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"

# Function words and syllables for three synthetic languages.
_LANGUAGE_VOCABULARIES = {
    "aa": (
        "the of and to in is that it".split(),
        "th er an ing ed on st re ble ou".split(),
    ),
    "bb": (
        "der und ein mit von zu im".split(),
        "sch ung keit pf ach ü ge ver lich".split(),
    ),
    "cc": ("и в не на что он".split(), "ст но ра ко ли ов же ты ми".split()),
}
LANGUAGES = tuple(_LANGUAGE_VOCABULARIES)


def prose(random: Random, n_words: int, language: str = "aa") -> str:
    """Generate sentences totaling ``n_words`` words, about a third of them function words."""
    function_words, syllables = _LANGUAGE_VOCABULARIES[language]

    def generate_word() -> str:
        if random.random() < 0.35:
            return random.choice(function_words)
        stem = "".join(random.choices(syllables, k=random.randint(2, 4)))
        return stem + random.choices(["", ",", ".", ".\n"], [30, 2, 3, 1])[0]

    return " ".join(generate_word() for _ in range(n_words)).replace("\n ", "\n")


def replace_random_words(random: Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in random.sample(range(len(words)), n_edits):
        words[index] = f"edit{random.randrange(10**9)}"
    return " ".join(words)


def junk(random: Random, n_words: int) -> str:
    """Generate low-quality text: all uppercase, symbol-heavy, or a single repeated word."""
    words = prose(random, n_words).split()
    return random.choice(
        ["!! ".join(words).upper(), "### ".join(words), " ".join([words[0]] * n_words)]
    )


def insulting(random: Random, n_words: int) -> str:
    """Generate toxic text in which every 25th word is a placeholder insult."""
    words = prose(random, n_words).split()
    words[::25] = random.choices(["dunderpate", "numbskull"], k=len(words[::25]))
    return " ".join(words)
