"""Word lists for detecting personal names and generating synthetic ones."""

LATIN = "Latin"
CYRILLIC = "Cyrillic"
GREEK = "Greek"
FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names that are not also everyday words, keyed by script and typical gender.
GIVEN_NAMES = {
    (LATIN, FEMALE): (
        "Alice Amelia Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Janet Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Maria Marie Mary Monika Natalia Olivia "
        "Patricia Priya Sarah Sofia Sophie Susan Ursula"
    ).split(),
    (LATIN, MALE): (
        "Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Diego Edward François George Hans Henry Jacques "
        "James Javier John José Joseph Juan Jürgen Klaus Luis Lukas Matthew Michael Miguel Nicolas Oliver Paul "
        "Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        CYRILLIC,
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        CYRILLIC,
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (GREEK, FEMALE): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία Σοφία".split(),
    (GREEK, MALE): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics that precede a name, keyed by the gender they indicate.
TITLES = {
    FEMALE: "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra".split(),
    MALE: "Herr Monsieur Mr Señor Sr".split(),
    UNKNOWN: "Dr Mx Prof".split(),
}
# Particles that appear in multi-word surnames.
SURNAME_PARTICLES = (
    "al bin da de del della den der di do dos du ibn la le ten ter van von zu".split()
)

# Consonants and vowels used to generate synthetic names.
SYLLABLE_LETTERS = {
    LATIN: ("bcdfghklmnprstv", "aeiou"),
    CYRILLIC: ("бвгдзклмнпрстф", "аеиоу"),
    GREEK: ("βγδθκλμνπρτφ", "αεηιο"),
}

# Suffixes for synthetic given names and surnames. Latin-script surnames are gender-neutral.
GIVEN_NAME_ENDINGS = {
    (LATIN, FEMALE): "na",
    (LATIN, MALE): "rto",
    (LATIN, UNKNOWN): "ly",
    (CYRILLIC, FEMALE): "на",
    (CYRILLIC, MALE): "мир",
    (CYRILLIC, UNKNOWN): "ша",
    (GREEK, FEMALE): "νη",
    (GREEK, MALE): "νος",
    (GREEK, UNKNOWN): "λι",
}
SURNAME_ENDINGS = {
    (LATIN, FEMALE): "ner",
    (LATIN, MALE): "ner",
    (CYRILLIC, FEMALE): "нова",
    (CYRILLIC, MALE): "нов",
    (GREEK, FEMALE): "δου",
    (GREEK, MALE): "δης",
}
FEMALE_SURNAME_PATTERN = "(ва|на|ая|[αάηή]|ο[υύ])$"
