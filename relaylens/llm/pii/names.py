"""Reference data and helpers for detecting personal names and generating surrogates."""

import unicodedata

FEMALE = "female_name"
MALE = "male_name"
UNKNOWN = "given_name"
SURNAME = "surname"
NAME_KINDS = (FEMALE, MALE, UNKNOWN, SURNAME)

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """
        alice amelia ana anna barbara camille carmen charlotte chloé claire claudia elena elizabeth emily emma
        fatima hannah helen ingrid isabel jane jennifer jessica julia karen laura linda lucía margaret maria
        marie mary monika nathalie olivia patricia priya sabine sarah sophie susan ursula""".split(),
    (
        "LATIN",
        MALE,
    ): """
        ahmed alejandro andreas andrew antoine antonio carlos charles daniel david diego edward françois george
        hans henry jacques james javier john jorge josé joseph juan jürgen klaus louis luis matthew michael
        miguel nicolas oliver paul peter pierre rahul richard robert stefan thomas william""".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): """
        анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия""".split(),
    (
        "CYRILLIC",
        MALE,
    ): "александр алексей андрей борис владимир дмитрий иван михаил николай павел пётр сергей".split(),
    (
        "GREEK",
        FEMALE,
    ): "αγγελική βασιλική γεωργία δήμητρα ελένη κατερίνα μαρία σοφία".split(),
    (
        "GREEK",
        MALE,
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
}
GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}

# Honorifics by gender. A trailing full stop is optional when matching.
TITLES = {
    FEMALE: "Doña Frau Madame Miss Mlle. Mme. Mrs. Ms. Señora Sra. Госпожа г-жа Κυρία".split(),
    MALE: "Herr Monsieur Mr. Señor Sr. Господин г-н Κύριος".split(),
    UNKNOWN: "Dr. Prof.".split(),
}
GENDER_BY_TITLE = {
    title.rstrip("."): gender for gender, titles in TITLES.items() for title in titles
}

# Consonants and vowels used to generate surrogate names, by script.
CONSONANTS_AND_VOWELS = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρτφ", "αειο"),
}
# Suffixes for surrogate given names and surnames. Cyrillic and Greek surnames are also gendered.
GIVEN_ENDINGS = {
    "LATIN": {FEMALE: "ina", MALE: "ert", UNKNOWN: "en"},
    "CYRILLIC": {FEMALE: "ина", MALE: "имир", UNKNOWN: "еня"},
    "GREEK": {FEMALE: "ίνα", MALE: "ίνος", UNKNOWN: "ί"},
}
SURNAME_ENDINGS = {
    "LATIN": {FEMALE: "er", MALE: "er"},
    "CYRILLIC": {FEMALE: "ова", MALE: "ов"},
    "GREEK": {FEMALE: "άκη", MALE: "άκης"},
}


def detect_script(letter: str) -> str:
    """Return the script of a letter, such as LATIN or CYRILLIC, based on its Unicode name."""
    return unicodedata.name(letter, "LATIN").split()[0]


def infer_surname_gender(surname: str) -> str:
    """Infer gender from the suffix of a lowercase surname, defaulting to male for scripts without gendered suffixes."""
    if detect_script(surname[0]) == "GREEK":
        return MALE if surname.endswith("ς") else FEMALE
    return FEMALE if surname.endswith(("ва", "на", "ая")) else MALE
