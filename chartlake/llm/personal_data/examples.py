"""Synthetic training sentences for when no real annotations exist. All values are fictitious.

Each sentence contains one value among filler words: either personal data or a hard negative.
Some templates are personal data by format alone, and others only when preceded by a cue word.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.personal_data.candidates import CUES, NON_PERSONAL_CUES, UNITS
from chartlake.operators.frames import literal_frame

# In a template, # is a digit, N a digit from 2 to 9, X a hex digit, and <name> a named placeholder.
# L is the Luhn check digit, and KK the IBAN check digits.
_PERSONAL_TEMPLATES = {
    "email": (
        *("<user>@<site>.<tld>", "<user> @ <site>.<tld>", "<user> at <site> dot <tld>"),
        *(
            "<user> [at] <site> [dot] <tld>",
            "<user>(at)<site>.<tld>",
            "<user>@<site>[.]<tld>",
        ),
        *("<user>{at}<site>{dot}<tld>", "<user> at mail dot <site> dot <tld>"),
    ),
    "ip": (
        *(
            "<byte>[.]<byte>[.]<byte>[.]<byte>",
            "<byte> dot <byte> dot <byte> dot <byte>",
        ),
        *(
            "2XXX:XXX:XXXX:XX:XXXX:XXXX:XXX:XXXX",
            "2XXX:XXXX::XXXX",
            "fe80::XXXX:XXXX:XXXX:XXXX",
        ),
    ),
    "card": (
        *(
            "4##############L",
            "5### #### #### ###L",
            "4###-####-####-###L",
            "4###.####.####.###L",
        ),
        *("37## ###### ####L", "34############L", "6011###########L", "4###########L"),
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "+1 (N##) N##-####",
            "1-N##-N##-####",
        ),
        *("+N# ## #### ####", "+N# # ## ## ## ##", "+N# ### ### ###", "+N##########"),
        *("0N# #### ####", "0N ## ## ## ##", "0N##/#######", "(0N#) #### ####"),
    ),
    "national_id": ("###-##-####",),
    "iban": (
        *("DEKK #### #### #### #### ##", "FRKK #### #### #### #### #### ###"),
        *(
            "ESKK####################",
            "GBKK WEST #### #### #### ##",
            "BEKK #### #### ####",
        ),
    ),
}
_CUE_DEPENDENT_TEMPLATES = {
    "email": ("<word> at <site>.<tld>",),
    "ip": ("<byte>.<byte>.<byte>.<byte>",),
    "card": ("4### #### #### ####", "5###############"),
    "phone": ("N#########", "N##-####", "N## N## ####", "N## ### ###", "0##########"),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("<year>-0N-1#", "1#.0N.<year>", "N/2#/<year>", "0N/1#/<year>"),
}
_NON_PERSONAL_TEMPLATES = (
    *(
        "<year>-<year>",
        "<year> <year> <year>",
        "<year>-0N-1# 1#:3#:4#",
        "1#:2#:3#",
        "1#########",
    ),
    *(
        "1############",
        "978-#-###-#####-#",
        "978##########",
        "N##.###.###.9##",
        "N.###.###",
    ),
    *(
        "N# ### ###",
        "N ### ### ###",
        "N#.######",
        "N######.##",
        "#.##.####",
        "#####-####",
    ),
    *(
        "## ## ## ## ## ##",
        "#######",
        "########",
        "############",
        "###-#######-#######",
    ),
    *(
        "AB##CDEF########",
        "SK############",
        "look at www.<site>.<tld>",
        "<word> at <word>.<word>",
    ),
    *("<word> at #.##", "<word> @ ##.##", "<word>@#.#.#"),
)
_FILLER_WORDS = """
    the of and was is for with on we our my here new saw today garden river found later
    der und ist le est el con
""".split()
_NAMES = ("ana", "li", "sam.lee", "j_doe", "kim84", "m.rossi", "alex", "noor.k2")


def generate_synthetic_annotations(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences as ``text`` and ``spans``, an array of ``kind, start, end``."""
    rng = random.Random(seed)
    sentences = [_generate_sentence(rng) for _ in range(count)]
    df = literal_frame(spark, sentences, "text string, kind string, start int, end int")
    spans = F.filter(
        F.array(F.struct("kind", "start", "end")), lambda span: span["kind"] != ""
    )
    return df.select("text", spans.alias("spans"))


def _generate_sentence(rng: random.Random) -> tuple[str, str, int, int]:
    """Return a random sentence and its value's kind (empty if not personal), start and end."""
    templates = rng.choices(
        [_PERSONAL_TEMPLATES, _CUE_DEPENDENT_TEMPLATES, None], [3, 4, 3]
    )[0]
    kind, template = "", rng.choice(_NON_PERSONAL_TEMPLATES)
    if templates:
        kind, template = rng.choice(
            [(kind, template) for kind in templates for template in templates[kind]]
        )
    cue = rng.choice(CUES[kind]) if kind and rng.random() < 0.4 else ""
    if templates is _CUE_DEPENDENT_TEMPLATES and not cue:
        kind = ""
    if not kind and rng.random() < 0.4:
        cue = rng.choice(NON_PERSONAL_CUES)

    prefix = "".join(
        f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randrange(5))
    )
    if cue:
        prefix += rng.choice([cue, cue.title()]) + rng.choice(
            [" ", ": ", " no. ", " is "]
        )
    unit = [rng.choice(UNITS)] if not kind and rng.random() < 0.2 else []
    suffix = "".join(f" {word}" for word in unit + rng.choices(_FILLER_WORDS, k=2))
    value = _fill_template(template, rng)
    return (
        f"{prefix}{value}{rng.choice([suffix, '.'])}",
        kind,
        len(prefix),
        len(prefix + value),
    )


def _fill_template(template: str, rng: random.Random) -> str:
    choices = {
        "#": string.digits,
        "N": "23456789",
        "X": "0123456789abcdef",
        "<byte>": range(256),
        "<year>": range(1930, 2030),
        "<user>": _NAMES,
        "<word>": _FILLER_WORDS,
        "<site>": ("example", "example-mail", "example2"),
        "<tld>": ("com", "org", "net", "de", "fr"),
    }
    value = re.sub(
        "|".join(choices), lambda match: str(rng.choice(choices[match[0]])), template
    )
    if value.endswith("L"):
        digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        total = sum(digits[1::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[::2]
        )
        value = f"{value[:-1]}{-total % 10}"
    if value[2:4] == "KK":
        rearranged = f"{value[4:]}{value[:2]}00".replace(" ", "")
        number = int("".join(str(int(char, 36)) for char in rearranged))
        value = f"{value[:2]}{98 - number % 97:02}{value[4:]}"
    return value
