"""Explicit schemas for the source tables. Schema inference is never used."""

JUDGEMENTS = "judgements"
DESCRIPTIONS = "product_descriptions"
ATTRIBUTES = "product_attributes"
DELIVERIES = "csv_deliveries"
SEARCH_RESULTS = "search_results"
DESCRIPTION_UPDATES = "description_updates"
SAVED_VECTORS = "saved_word_vectors"
STOP_WORDS = "stop_words"
SPELLING_FIXES = "spelling_fixes"

SCHEMAS = {
    JUDGEMENTS: "id bigint, product_uid bigint, product_title string, search_term string, relevance double",
    DESCRIPTIONS: "product_uid bigint, product_description string",
    ATTRIBUTES: "product_uid bigint, name string, value string",
    DELIVERIES: "file_id bigint, dataset string, file_encoding string, file_bytes binary",
    SEARCH_RESULTS: (
        "result_id bigint, search_id bigint, shown_at timestamp, "
        "search_term string, product_uid bigint, product_title string"
    ),
    DESCRIPTION_UPDATES: (
        "update_id bigint, product_uid bigint, changed_at timestamp, "
        "is_deleted boolean, product_description string"
    ),
    SAVED_VECTORS: "word string, embedding array<float>",
    STOP_WORDS: "word string",
    SPELLING_FIXES: "search_term string, corrected_term string",
}

# CSV file names (without extension) for the three main tables.
CSV_FILE_NAMES = {
    JUDGEMENTS: "train",
    DESCRIPTIONS: "product_descriptions",
    ATTRIBUTES: "attributes",
}

SAVED_VECTOR_SIZE = 100
