"""Reference data for detecting person names and generating surrogate names."""

from typing import NamedTuple

FEMALE = "female_name"
MALE = "male_name"
UNKNOWN_GENDER = "given_name"
FAMILY = "family_name"
NAME_KINDS = (FEMALE, MALE, UNKNOWN_GENDER, FAMILY)


class Script(NamedTuple):
    """A script's common given names, and the letters and suffixes used to generate family names."""

    female: list[str]
    male: list[str]
    consonants: str
    vowels: str
    female_endings: tuple[str, ...]
    male_endings: tuple[str, ...]
    female_last_letters: tuple[str, ...]


# Keyed by the first word of the Unicode names of the script's letters.
SCRIPTS = {
    "LATIN": Script(
        female=(
            "alice amanda amy ana angela anna anne barbara camille carmen carol catherine "
            "charlotte chloé claire claudia elena elizabeth emily emma fatima hannah helen "
            "isabel jane jennifer jessica julia karen katrin laura linda lisa lucía margaret "
            "maria maría marie mary monika nancy olivia patricia priya sabine sarah sofia "
            "sophie susan ursula"
        ).split(),
        male=(
            "ahmed alexander andreas andrew antonio bob brian carlos charles christopher "
            "daniel david diego edward françois george hans henry jacques james javier john "
            "josé joseph juan jürgen kevin klaus louis luis lukas manuel mark matthew michael "
            "miguel mohammed nicolas pablo paul pedro peter philippe pierre richard robert "
            "stefan thomas william wolfgang"
        ).split(),
        consonants="bdfghklmnprstvw",
        vowels="aeiou",
        female_endings=(),
        male_endings=("son", "ley", "ton", "mann", "ner", "rez", "nard"),
        female_last_letters=(),
    ),
    "CYRILLIC": Script(
        female="анна дарья екатерина елена ирина мария наталья ольга светлана татьяна".split(),
        male="александр алексей андрей борис дмитрий иван михаил николай павел сергей".split(),
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        female_endings=("нова", "лева", "кина", "вская"),
        male_endings=("нов", "лев", "кин", "вский"),
        female_last_letters=("а", "я"),
    ),
    "GREEK": Script(
        female="αγγελική άννα βασιλική δήμητρα ειρήνη ελένη κατερίνα μαρία σοφία".split(),
        male="ανδρέας βασίλης γιάννης γιώργος δημήτρης κώστας νίκος πέτρος χρήστος".split(),
        consonants="βγδκλμνπρτ",
        vowels="αειο",
        female_endings=("λάκη", "νίδου", "τοπούλου"),
        male_endings=("λάκης", "νίδης", "τόπουλος"),
        female_last_letters=("α", "ά", "η", "ή", "υ", "ύ"),
    ),
}

# Maps each honorific to the gender it implies for the given name that follows.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Mr Herr Herrn Monsieur Señor Sr Господин Κύριος".split(), MALE),
    **dict.fromkeys("Dr Prof Mx".split(), UNKNOWN_GENDER),
}

GIVEN_NAMES = {
    name: kind
    for script in SCRIPTS.values()
    for kind, names in ((FEMALE, script.female), (MALE, script.male))
    for name in names
}
