"""English Snowball (Porter2) stemmer.

Written from the published algorithm (M. F. Porter, "Snowball: A language for
stemming algorithms", 2001, English stemmer, revision with the exceptional-form
lists).  It is a small pure-Python helper: Spark applies it through the Arrow
batch UDFs in :mod:`affinity.functions.stemming`, never row by row in the JVM.

The whole input string is treated as one word, so a multi-word phrase only
changes at its end ("running dogs" -> "running dog").
"""

from __future__ import annotations

_VOWELS = frozenset("aeiouy")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_LI_ENDINGS = frozenset("cdeghkmnrt")

# Exceptional forms of the published algorithm, looked up before any step: words
# with a fixed stem, and the words kept whole after step 1a with their plurals and
# inflections.
_EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
    "inning": "inning", "innings": "inning", "outing": "outing", "outings": "outing",
    "canning": "canning", "cannings": "canning", "herring": "herring",
    "herrings": "herring", "earring": "earring", "earrings": "earring",
    "proceed": "proceed", "proceeds": "proceed", "proceeded": "proceed",
    "proceeding": "proceed", "exceed": "exceed", "exceeds": "exceed",
    "exceeded": "exceed", "exceeding": "exceed", "succeed": "succeed",
    "succeeds": "succeed", "succeeded": "succeed", "succeeding": "succeed",
}

# Suffix lists of steps 2, 3 and 4, longest first, so that the first match is the
# longest one, as the algorithm requires.
_STEP2 = (
    "ization", "ational", "fulness", "ousness", "iveness", "tional", "biliti",
    "lessli", "entli", "ation", "alism", "aliti", "ousli", "iviti", "fulli", "enci",
    "anci", "abli", "izer", "ator", "alli", "bli", "ogi", "li",
)
_STEP2_REPLACE = {
    "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent",
    "izer": "ize", "ization": "ize", "ational": "ate", "ation": "ate", "ator": "ate",
    "alism": "al", "aliti": "al", "alli": "al", "fulness": "ful", "ousli": "ous",
    "ousness": "ous", "iveness": "ive", "iviti": "ive", "biliti": "ble", "bli": "ble",
    "fulli": "ful", "lessli": "less",
}
_STEP3 = ("ational", "tional", "alize", "icate", "iciti", "ative", "ical", "ness", "ful")
_STEP3_REPLACE = {
    "tional": "tion", "ational": "ate", "alize": "al", "icate": "ic", "iciti": "ic",
    "ical": "ic", "ful": "", "ness": "", "ative": "",
}
_STEP4 = (
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti",
    "ous", "ive", "ize", "ion", "al", "er", "ic",
)


def _region_start(word: str, start: int) -> int:
    """Index after the first non-vowel that follows a vowel, searching from start."""
    for i in range(start + 1, len(word)):
        if word[i] not in _VOWELS and word[i - 1] in _VOWELS:
            return i + 1
    return len(word)


def _short_syllable_end(word: str) -> bool:
    """True when the word ends in a short syllable."""
    n = len(word)
    if n >= 3:
        return (
            word[-1] not in _VOWELS
            and word[-1] not in "wxY"
            and word[-2] in _VOWELS
            and word[-3] not in _VOWELS
        )
    return n == 2 and word[0] in _VOWELS and word[1] not in _VOWELS


def _has_vowel(text: str) -> bool:
    return any(ch in _VOWELS for ch in text)


def stem(token: str) -> str:
    """Return the Porter2 stem of one token (lowercased first)."""
    word = token.lower()
    if len(word) <= 2:
        return word
    if word in _EXCEPTIONS:
        return _EXCEPTIONS[word]

    # Unify apostrophes and drop a leading one.
    word = word.replace("’", "'").replace("‘", "'").replace("‛", "'")
    if word.startswith("'"):
        word = word[1:]

    # Mark consonant y as Y: at the start, and after a vowel.
    if word.startswith("y"):
        word = "Y" + word[1:]
    chars = list(word)
    for i in range(1, len(chars)):
        if chars[i] == "y" and chars[i - 1] in _VOWELS:
            chars[i] = "Y"
    word = "".join(chars)

    if word.startswith(("gener", "arsen")):
        r1 = 5
    elif word.startswith("commun"):
        r1 = 6
    else:
        r1 = _region_start(word, 0)
    r2 = _region_start(word, r1) if r1 < len(word) else len(word)

    # Step 0: possessive endings.
    for suffix in ("'s'", "'s", "'"):
        if word.endswith(suffix):
            word = word[: -len(suffix)]
            break

    # Step 1a.
    if word.endswith("sses"):
        word = word[:-2]
    elif word.endswith(("ied", "ies")):
        word = word[:-2] if len(word) > 4 else word[:-1]
    elif word.endswith(("us", "ss")):
        pass
    elif word.endswith("s"):
        if _has_vowel(word[:-2]):
            word = word[:-1]

    # Step 1b.
    for suffix in ("eedly", "ingly", "edly", "eed", "ing", "ed"):
        if not word.endswith(suffix):
            continue
        if suffix in ("eed", "eedly"):
            if len(word) - len(suffix) >= r1:
                word = word[: -len(suffix)] + "ee"
        elif _has_vowel(word[: -len(suffix)]):
            word = word[: -len(suffix)]
            if word.endswith(("at", "bl", "iz")):
                word += "e"
            elif word.endswith(_DOUBLES):
                word = word[:-1]
            elif r1 >= len(word) and _short_syllable_end(word):
                word += "e"
        break

    # Step 1c.
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in _VOWELS:
        word = word[:-1] + "i"

    # Step 2.
    for suffix in _STEP2:
        if not word.endswith(suffix):
            continue
        if len(word) - len(suffix) >= r1:
            if suffix == "ogi":
                if len(word) >= 4 and word[-4] == "l":
                    word = word[:-1]
            elif suffix == "li":
                if len(word) >= 3 and word[-3] in _LI_ENDINGS:
                    word = word[:-2]
            else:
                word = word[: -len(suffix)] + _STEP2_REPLACE[suffix]
        break

    # Step 3.
    for suffix in _STEP3:
        if not word.endswith(suffix):
            continue
        if len(word) - len(suffix) >= r1:
            if suffix == "ative":
                if len(word) - len(suffix) >= r2:
                    word = word[:-5]
            else:
                word = word[: -len(suffix)] + _STEP3_REPLACE[suffix]
        break

    # Step 4.
    for suffix in _STEP4:
        if not word.endswith(suffix):
            continue
        if len(word) - len(suffix) >= r2:
            if suffix == "ion":
                if len(word) >= 4 and word[-4] in "st":
                    word = word[:-3]
            else:
                word = word[: -len(suffix)]
        break

    # Step 5.
    if word.endswith("e"):
        if len(word) - 1 >= r2:
            word = word[:-1]
        elif len(word) - 1 >= r1 and not _short_syllable_end(word[:-1]):
            word = word[:-1]
    elif word.endswith("ll") and len(word) - 1 >= r2:
        word = word[:-1]

    return word.replace("Y", "y")
