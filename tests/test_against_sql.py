"""Each report against its DuckDB reference SQL, on the sf0.01 and odd tables."""

import pytest

from ferry.plans import collection, feeds, keylists, text, topic
from tests.compare import assert_same, duck

CASES = [
    (keylists.keys_left_outer_join, keylists.KEYS_WITH_DOCUMENT_FIELDS_SQL),
    (keylists.keys_matched_once, keylists.DOCUMENTS_NAMED_ONCE_SQL),
    (keylists.reconcile_both_directions, keylists.KEY_AND_DOCUMENT_STATUS_SQL),
    (keylists.validate_object_ids, keylists.KEY_FORM_CHECK_SQL),
    (keylists.reconcile_normalized_keys, keylists.TIDIED_KEY_ROUTES_SQL),
    (keylists.key_list_profile, keylists.KEY_FILE_PROFILE_SQL),
    (keylists.duplicate_keys, keylists.KEYS_LISTED_TWICE_SQL),
    (keylists.unlisted_records_per_make, keylists.LISTED_DOCUMENTS_PER_MAKE_SQL),
    (keylists.reconcile_unlisted_records, keylists.DOCUMENT_ROUTES_SQL),
    (keylists.keys_routed_per_list, keylists.KEY_ROUTES_PER_LIST_SQL),
    (keylists.suggest_ids_for_missing_keys, keylists.IDS_WITH_PREFIX_SQL),
    (keylists.copy_csv, keylists.KEY_COLUMN_SQL),
    (feeds.row_occurrence_counts, feeds.RECORD_COUNTS_SQL),
    (feeds.distinct_rows, feeds.DISTINCT_RECORDS_SQL),
    (feeds.duplicate_rows, feeds.REPEATED_RECORDS_SQL),
    (feeds.rows_in_every_file, feeds.RECORDS_IN_ALL_FILES_SQL),
    (feeds.rows_in_at_least_k_files, feeds.RECORDS_IN_TWO_FILES_SQL),
    (feeds.route_common_rows, feeds.RECORDS_ROUTED_BY_COUNT_SQL),
    (feeds.encode_rows_json, feeds.FEED_ROW_MESSAGES_SQL),
    (feeds.cast_feed_rows, feeds.FEED_ROWS_WITH_INT_YEAR_SQL),
    (feeds.validate_feed_rows, feeds.FEED_ROW_CHECK_SQL),
    (feeds.feed_file_profile, feeds.FEED_FILE_PROFILE_SQL),
    (feeds.feed_collection_diff, feeds.FEED_AGAINST_COLLECTION_SQL),
    (collection.make_counts, collection.DOCUMENTS_PER_MAKE_SQL),
    (collection.records_created_per_month, collection.DOCUMENTS_PER_CREATION_MONTH_SQL),
    (collection.make_spelling_variants, collection.MAKE_SPELLINGS_SQL),
    (collection.duplicate_plates, collection.SHARED_PLATES_SQL),
    (collection.content_duplicate_docs, collection.CONTENT_COPIES_SQL),
    (collection.preview_records, collection.FIRST_TWENTY_BY_ID_SQL),
    (collection.collection_to_csv, collection.FLAT_DOCUMENTS_SQL),
    (collection.collection_to_csv_by_make, collection.FLAT_DOCUMENTS_MAKE_LAST_SQL),
    (collection.records_to_csv, collection.VEHICLE_FIELDS_SQL),
    (topic.latest_record_per_key, topic.NEWEST_PER_KEY_SQL),
    (topic.dedupe_redelivered_messages, topic.FIRST_COPIES_SQL),
    (topic.messages_per_partition, topic.PARTITION_REPORT_SQL),
    (topic.late_messages, topic.LATE_MESSAGES_SQL),
    (topic.hot_message_keys, topic.TOP_TEN_KEYS_SQL),
    (topic.message_counts_by_hour, topic.HOURLY_COUNTS_SQL),
    (topic.offset_gap_ranges, topic.UNREAD_OFFSETS_SQL),
    (feeds.agreement_per_make, feeds.RECORDS_AGREED_PER_MAKE_SQL),
    (text.word_count_table, text.TOKEN_COUNTS_SQL),
    (text.word_count_per_file, text.TOKEN_COUNTS_PER_FILE_SQL),
    (text.word_file_counts, text.FILES_PER_TOKEN_SQL),
    (text.top_words, text.TOP_TWENTY_TOKENS_SQL),
    (text.line_stats_per_file, text.LINE_STATS_SQL),
    (text.word_count_folded, text.FOLDED_WORD_COUNTS_SQL),
    (text.typical_words_per_file, text.TEN_TYPICAL_WORDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(query(spark, folder), duck(folder), sql)
