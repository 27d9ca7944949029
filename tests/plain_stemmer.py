"""Character-based reference Porter (1980) stemmer, used to verify the library's regex implementation."""

# Rules for steps 2, 3 and 4 of the paper, duplicated here so tests catch incorrect entries in the library.
STEP_2_RULES = """
    ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e ousli>ous ization>ize
    ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble
"""
STEP_3_RULES = "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>"
DOUBLE_SUFFIXES, DERIVING_SUFFIXES = (
    dict(rule.split(">") for rule in step.split())
    for step in (STEP_2_RULES, STEP_3_RULES)
)
FINAL_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()


def reference_stem(word: str) -> str:
    word = _replace_suffix(
        word, {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}, min_measure=0
    )
    word = _strip_participle_suffix(word)
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_suffix(word, DERIVING_SUFFIXES, min_measure=1)
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, dict.fromkeys(FINAL_SUFFIXES, ""), min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, min_measure=1)
    stem = _replace_suffix(word, {"ed": "", "ing": ""}, min_measure=0)
    if stem == word or "v" not in _consonant_vowel_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem.endswith(stem[-1] * 2) and _consonant_vowel_pattern(stem).endswith("cc"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if _is_short(stem) else stem


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    suffix = max(filter(word.endswith, rules), key=len, default="")
    stem = word.removesuffix(suffix)
    return stem + rules[suffix] if suffix and _measure(stem) >= min_measure else word


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel in the word to ``v`` and each consonant to ``c``."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(stem: str) -> int:
    return _consonant_vowel_pattern(stem).count("vc")


def _is_short(stem: str) -> bool:
    return (
        _measure(stem) == 1
        and _consonant_vowel_pattern(stem).endswith("cvc")
        and stem[-1] not in "wxy"
    )
