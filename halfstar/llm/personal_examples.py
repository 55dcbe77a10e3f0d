"""Synthetic passages with labelled personal data (PII) spans, used to train the default tagger.

Corpora rarely include span annotations, and real PII cannot be distributed. In the templates below,
`#` is a digit, `N` a digit from 2 to 9, `O` an octet, `H` a hexadecimal group, `W` a word, `U` an
uppercase letter, `T` a top-level domain and `L` the Luhn check digit of all preceding digits.
"""

import random
from string import ascii_lowercase, ascii_uppercase, digits

from halfstar.llm.segments import luhn_sum
from halfstar.llm.semimarkov import Example

FORMATS = {
    "email": (
        *(
            "W@W.T",
            "W.W@W.T",
            "W##@W.T",
            "W_W@W.W.T",
            "W.##@W.W.T",
            "W+W@W-W.T",
            "W-W@W#.T",
        ),
        *("W.W#@W#.W.T", "W[at]W[dot]T", "W [at] W [dot] T", "W.W [at] W.T"),
        *("W at W dot T", "W dot W at W dot T"),
    ),
    "ip": (
        *(
            "O.O.O.O",
            "O.O.O.O",
            "O.O.O.O",
            "10.O.O.O",
            "2001:H:H:H:H:H:H:H",
            "2001:H::H:H",
        ),
        *("H:H:H:H:H:H:H:H", "fe80::H:H:H:H", "H:H:H::H"),
    ),
    # Label 16-digit numbers as cards even if a typo makes them fail the Luhn check.
    "card": (
        *(
            "###############L",
            "################",
            "#### #### #### ###L",
            "#### #### #### ####",
        ),
        *(
            "####-####-####-###L",
            "####-####-####-####",
            "37############L",
            "34## ###### ####L",
        ),
    ),
    "phone": (
        *(
            "+1 (###) N##-####",
            "+1 N## N## ####",
            "+1-N##-N##-####",
            "+N# ## #### ####",
        ),
        *(
            "+N###########",
            "+N# (0)## ########",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
        ),
        *("0## #### ####", "0# ## ## ## ##", "0###/#######", "1-800-N##-####"),
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "UU## #### #### #### #### ##",
        "UU" + "#" * 20,
        "UU## UUUU #### #### #### ##",
    ),
}
CUES = {
    "email": ("email", "e-mail:", "contact", "write to", "from:"),
    "ip": ("IP", "host", "server", "address:", "client"),
    "card": ("card", "card number:", "Visa", "paid with"),
    "phone": ("phone:", "call", "Tel.", "fax", "mobile", "call me on"),
    "ssn": ("SSN", "ssn:", "social security number"),
    "iban": ("IBAN", "IBAN:", "account", "transfer to"),
}
# Negative examples: numbers and symbols that are not PII.
NEGATIVE_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "19##",
        "20##",
        "#####",
        "#######",
        "########",
        "##########",
        "#" * 22,
    ),
    *("#.#", "#.##", "#.##############", "+#", "+#.#", "##%", "$#,###.##", "#,###,###"),
    *("#.#.#", "v#.##.#", "#.#.####.##", "N##.9##.7##.O", "O.O.O.O.O.O", "W@#.#.#"),
    *(
        "20##-0#-1#",
        "0#/1#/20##",
        "1#.0#.20##",
        "1#:##",
        "0#:##:##",
        "17###########",
        "(20##)",
    ),
    *("#-#", "###-###", "19##-20##", "# ### ###", "## ## ## ##", "19## 19## 20## 20##"),
    *("978-#-###-#####-#", "978##########", "W#", "U#", "UU-####", "H", "HH"),
    *("[#]", "[##]", "[W]", "@W", "W @ W", "W.T", "dot T"),
)
NEGATIVE_CUES = (
    "version",
    "Version",
    "page",
    "order",
    "ISBN",
    "on",
    "at",
    "total:",
    "No.",
    "chapter",
)
# "at" and "dot" occur in normal prose as well as obfuscated emails, with "at" far more frequent.
FILLERS = (*"W" * 32, *["at"] * 7, "dot")
DOMAINS = ("com", "org", "net", "edu", "de", "fr", "io", "co.uk")
PUNCTUATION_TEMPLATES = (
    "{}.",
    "{}.",
    "{},",
    "({})",
    "<{}>",
    '"{}"',
    "{}!!",
    "**{}**",
    "| {} |",
)
KINDS = tuple(FORMATS)


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate short passages, each containing one or two PII entities or negative examples."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> Example:
    passage, entities = _generate_filler(rng), []
    for _ in range(rng.randint(1, 2)):
        kind = rng.choices(
            [*KINDS, None], [*map(len, FORMATS.values()), len(NEGATIVE_FORMATS) * 0.7]
        )[0]
        if rng.random() < 0.25:
            passage += rng.choice(CUES.get(kind, NEGATIVE_CUES)) + " "
        prefix, suffix = rng.choice(["{}", rng.choice(PUNCTUATION_TEMPLATES)]).split(
            "{}"
        )
        value = _fill_template(rng.choice(FORMATS.get(kind, NEGATIVE_FORMATS)), rng)
        start = len(passage) + len(prefix)
        if kind:
            entities.append((KINDS.index(kind), start, start + len(value)))
        passage += f"{prefix}{value}{suffix} {_generate_filler(rng)}"
    return passage, entities


def _generate_filler(rng: random.Random) -> str:
    suffixes = rng.choices(
        ["", ".", ","], [8, 1, 1], k=rng.choice([0, 1, 2, 3, 0, 1, 2, 8])
    )
    return "".join(
        f"{_fill_template(rng.choice(FILLERS), rng)}{suffix} " for suffix in suffixes
    )


def _fill_template(layout: str, rng: random.Random) -> str:
    value = ""
    for char in layout:
        match char:
            case "#" | "N":
                value += rng.choice(digits if char == "#" else digits[2:])
            case "O":
                value += str(rng.randrange(rng.choice([10, 100, 256, 256])))
            case "H":
                value += f"{rng.randrange(1 << 16):x}"
            case "W":
                value += "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
            case "U":
                value += rng.choice(ascii_uppercase)
            case "T":
                value += rng.choice(DOMAINS)
            case "L":
                value += str(-luhn_sum("".join(filter(str.isdigit, value)) + "0") % 10)
            case _:
                value += char
    return value
