"""Labelled long strings: random ones as keys have them, and ordinary identifiers.

The random strings are drawn evenly from each of ``ALPHABETS``.  The ordinary ones
join common words in the ways that code, paths and prose do.  Both are made up
anew, always the same, so a model of them does not depend on the texts it judges.
"""

from __future__ import annotations

import random
import string

DIGITS, LOWER, UPPER = string.digits, string.ascii_lowercase, string.ascii_uppercase
ALPHABETS = {
    "base62": UPPER + LOWER + DIGITS,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
    "upper": UPPER + DIGITS,
    "lower": LOWER + DIGITS,
    "hex": DIGITS + "abcdef",
    "upper_hex": DIGITS + "ABCDEF",
}
WORDS = """
about access account action active address after agent align all amount and any api app application apply archive area array
article assets async attribute author auto available average back background base batch before begin between binary block board
body book border bottom branch bridge browser buffer build button bytes cache call cancel card case category center chain change
channel char check child class clean clear click client clock close cloud cluster code collection color column command comment
common company compare component compute config connect console const container content context control convert cookie copy core
count country create cross current custom customer daily data database date day debug decimal default define delete department
depth design detail development device dialog digital directory disable display document domain double down download draw driver
dynamic edit element email empty enable end engine english entry enum environment error event every example exception execute
exit expected export express extension external factory failure false feature fetch field file filter final find first fixed
flag float flow focus folder font footer for force form format found frame framework from full function game general generate get
github global government graph green group guide handler hash head header health height help hidden high history home host house
html icon identifier image implementation import include index info init initial inner input insert instance integer interface
internal international invalid item java javascript job join json jump kernel key keyboard kind label language last layer layout
leaf learning left length level library license light limit line link linux list listener load local location lock log login long
loop machine mail main make manager map market mask master match math max media member memory menu merge message meta method
middle min mobile mode model module month most mouse move multi music name native network never new news next node not note null
number object offset old online only open operator option order other out output over overflow owner package page paint panel
parameter parent parse part partner path pattern payment people performance permission person phone photo physical picture pipeline
place plain platform player plugin point policy pool popup port position post power prefix previous price primary print private
process product profile program progress project property protocol provider proxy public publish python quality query question
queue quick random range rate read ready real record red reference refresh region register release remote remove render replace
report repository request require reset resource response rest result retry return review right role root route row rule run
safe sample save scale schedule schema school science scope screen script scroll search section security select send sequence
server service session set setting shadow share shared shell shop short show side signal simple single site size slot small
social software sort source space special split stack standard start state static status step stop storage store stream string
strong style submit success summary support switch symbol sync system table tag target task team template terminal test text
theme thread throw time title toggle tool top total touch trace track traffic transaction transfer transform translation tree
trigger true type unique unit university unknown unsigned update upload upper url usage user util valid value variable vector
verify version vertical video view virtual visible volume wait warning watch water web website week weight white widget width
window with without word work world wrapper write year yellow you zero zone
aujourd avec dans developpement gouvernement informations nouvelle pour toujours utilisation
arbeit bundes gesellschaft geschwindigkeit nicht schreiben strasse versicherung verwaltung wirtschaft zeitung
ahora ciudad desarrollo direccion informacion nombre servicio siempre trabajo usuario
""".split()
STYLES = {
    "snake": lambda words, number: "_".join(words),
    "constant": lambda words, number: "_".join(words).upper(),
    "kebab": lambda words, number: "-".join(words),
    "camel": lambda words, number: words[0] + "".join(w.capitalize() for w in words[1:]),
    "pascal": lambda words, number: "".join(w.capitalize() for w in words),
    "path": lambda words, number: "/" + "/".join(words),
    "joined": lambda words, number: "".join(words),
    "shouted": lambda words, number: "".join(words).upper(),
    "numbered": lambda words, number: "_".join(words) + f"_{number % 1000}",
    "versioned": lambda words, number: "/".join(words[:2]) + f"/v{number % 10}/" + "-".join(words[2:]),
    "dated": lambda words, number: f"{1990 + number % 40}/{number % 12 + 1:02}/{number % 28 + 1:02}/" + "-".join(words),
    "assigned": lambda words, number: "_".join(words[:-1]) + "=" + words[-1],
    "repeated": lambda words, number: (UPPER + LOWER + DIGITS + "-=_/+")[number % 67] * (40 + number % 120),
    "digits": lambda words, number: f"{1990 + number % 40}-{number % 12 + 1:02}-{number % 28 + 1:02}-{number:010}",
}


def random_strings(draw: random.Random, alphabet: str, n: int) -> list[str]:
    """``n`` strings of 20 to 64 characters of one of ``ALPHABETS``."""
    return ["".join(draw.choices(ALPHABETS[alphabet], k=draw.randint(20, 64))) for _ in range(n)]


def ordinary_strings(draw: random.Random, style: str, n: int) -> list[str]:
    """``n`` strings of three to six words, joined in one of ``STYLES``."""
    return [STYLES[style](draw.choices(WORDS, k=draw.randint(3, 6)), draw.randrange(10**6)) for _ in range(n)]


def labelled_strings(each: int = 600) -> list[tuple[str, int]]:
    """value and label: ``each`` random strings of every alphabet (1) and ordinary ones of every style (0)."""
    draw = random.Random(1)
    return ([(s, 1) for a in ALPHABETS for s in random_strings(draw, a, each)]
            + [(s, 0) for style in STYLES for s in ordinary_strings(draw, style, each)])
