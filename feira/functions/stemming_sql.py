"""Porter stemmer (1980) in DuckDB SQL, implemented as a chain of regular expressions.

A consonant y is temporarily rewritten as Y so that simple character classes can match vowels and consonants.
"""

_V, _C = "[aeiouy]", "[^aeiouy]"
_M1 = f".*{_V}{_C}.*"
_M2 = f".*{_V}{_C}.*{_V}{_C}.*"
_SHORT_STEM_PATTERN = f"{_C}+{_V}[^aeiouywxY]"

# Rules for steps 2, 3 and 4 of the paper, as suffix:replacement pairs.
_STEP_2 = """
    ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al entli:ent eli:e ousli:ous
    ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous aliti:al iviti:ive biliti:ble
"""
_STEP_3 = "icate:ic ative: alize:al iciti:ic ical:ic ful: ness:"
_STEP_4 = "al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ou: ism: ate: iti: ous: ive: ize:"


def _build_suffix_step_sql(rules: str, root_pattern: str) -> str:
    cases = " ".join(
        rf"WHEN ends_with(w, '{suffix}') THEN regexp_replace(w, '^({root_pattern}){suffix}$', '\1{replacement}')"
        for suffix, replacement in (rule.split(":") for rule in rules.split())
    )
    return f"CASE {cases} ELSE w END"


_STEPS = (
    rf"regexp_replace(regexp_replace(w, '^y', 'Y'), '({_V})y', '\1Y', 'g')",
    r"regexp_replace(w, '(?:(ss)es|(i)es|(ss)|s)$', '\1\2\3')",
    rf"""if(ends_with(w, 'eed'), regexp_replace(w, '^({_M1}ee)d$', '\1'),
            regexp_replace(w, '^(.*{_V}.*)(ed|ing)$', '\1!'))""",
    f"""CASE WHEN w SIMILAR TO '(.*(at|bl|iz)|{_SHORT_STEM_PATTERN})!' THEN replace(w, '!', 'e')
             WHEN w SIMILAR TO '.*[^aeiouylsz]!' AND lower(w[-2]) = lower(w[-3]) THEN w[:-3]
             ELSE rtrim(w, '!') END""",
    rf"regexp_replace(w, '^(.*{_V}.*)[yY]$', '\1i')",
    _build_suffix_step_sql(_STEP_2, _M1),
    _build_suffix_step_sql(_STEP_3, _M1),
    f"if(w SIMILAR TO '.*[st]ion' AND w SIMILAR TO '{_M2}ion', w[:-4], {_build_suffix_step_sql(_STEP_4, _M2)})",
    f"if(w SIMILAR TO '{_M1}e' AND w NOT SIMILAR TO '{_SHORT_STEM_PATTERN}e', w[:-2], w)",
    f"if(ends_with(w, 'll') AND w SIMILAR TO '{_M2}', w[:-2], w)",
)

_STEP_CTES = ", ".join(
    f"step_{n + 1} AS (SELECT token, {step} AS w FROM step_{n})"
    for n, step in enumerate(_STEPS)
)

# Query that stems each token in a relation named ``distinct_tokens``.
STEMS_SQL = f"""
WITH step_0 AS (SELECT token, token AS w FROM distinct_tokens), {_STEP_CTES}
SELECT token, if(length(token) <= 2, token, lower(w)) AS stem FROM step_{len(_STEPS)}
"""
