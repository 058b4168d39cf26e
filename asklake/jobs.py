"""Registry of the library's jobs, by category and by name."""

from asklake.plans import refresh
from asklake.plans.graph import browse, communities, links, load, similarity
from asklake.plans.landing import documents, ingest
from asklake.plans.quality import catalog, raw_records, trusted_zone
from asklake.plans.reddit import daily, keywords, notices, posts
from asklake.plans.stack import snapshots
from asklake.plans.suggestions import common_ground, questions, topics
from asklake.plans.topics import prediction, statistics
from asklake.plans.trivia import batches
from asklake.plans.users import accounts, exports, interests
from asklake.plans.wiki import articles, checkpoint, generation, pages
from asklake.streaming import daily_files, listings, profiles

JOBS_BY_CATEGORY = {
    "End to end": [
        ingest.landing_ingest,
        documents.landing_raw_ingest,
        refresh.zones_full_refresh,
    ],
    "Forum posts": [
        posts.reddit_top_posts,
        posts.reddit_daily_top_landing,
        posts.reddit_clean_posts,
        keywords.reddit_post_grams,
        keywords.reddit_vocabulary,
        keywords.reddit_vocabulary_approx,
        keywords.reddit_tfidf_features,
        keywords.reddit_historic_to_trusted,
        keywords.reddit_to_exploitation,
        daily.reddit_daily_backfill,
        daily.reddit_daily_merge_trusted,
        notices.landing_notice_decode,
        notices.landing_reconciliation,
    ],
    "Q&A sites": [
        snapshots.stack_top_questions,
        snapshots.stack_collection_summary,
        snapshots.stack_latest_per_site,
        snapshots.stack_exchange_to_trusted,
    ],
    "Quiz questions": [
        batches.trivia_batches_landing,
        batches.trivia_decode_entities,
        batches.trivia_to_trusted,
    ],
    "Encyclopedia": [
        pages.wiki_pages_landing,
        pages.wiki_duplicate_titles,
        pages.wiki_textrank_keywords,
        generation.wiki_quota_sample,
        generation.wiki_prompts,
        generation.wiki_qa_model_answers,
        generation.wiki_reply_audit,
        generation.wiki_qa_generation,
        checkpoint.wiki_checkpoint_merge,
        generation.wiki_generation_progress,
        articles.wiki_qa_spot_check,
        articles.wiki_restore_content,
        articles.wikipedia_to_trusted,
    ],
    "Users": [
        accounts.accounts_from_names,
        accounts.public_profiles_generate,
        accounts.auth_import_records,
        accounts.account_documents_load,
        accounts.user_documents_load,
        exports.users_daily_export,
        exports.users_export_folders_load,
        exports.users_latest_export,
        exports.user_export_changes,
        exports.user_tech_flags,
        interests.user_topic_keywords,
        interests.user_topics_per_user,
        interests.user_keyword_refresh,
        interests.user_interest_profiles,
    ],
    "Graph": [
        load.graph_load_nodes,
        load.graph_load_edges,
        load.graph_incremental_upsert,
        load.question_id_collisions,
        load.graph_integrity_report,
        browse.graph_user_topic_paths,
        browse.graph_bulk_export,
        similarity.question_similarity,
        similarity.user_similarity,
        similarity.similar_pairs_ranked,
        similarity.keyword_similarity,
        similarity.question_similarity_approx,
        similarity.user_similarity_approx,
        links.similar_users_upsert,
        links.user_link_strength,
        links.user_link_components,
        communities.user_communities,
        communities.community_topic_profiles,
        communities.question_communities,
        communities.partition_modularity,
    ],
    "Topics": [
        statistics.topic_keywords,
        statistics.topic_frequency,
        statistics.topic_similarity,
        statistics.topic_supply_demand,
        statistics.topic_stats_approx,
        prediction.topic_prediction,
    ],
    "Suggestions": [
        common_ground.pair_shared_interests,
        common_ground.pair_profile_match,
        questions.pair_question_suggestions,
        questions.user_question_suggestions,
        topics.user_topic_recommendations,
    ],
    "Quality": [
        raw_records.landing_rejects,
        raw_records.questions_conform_union,
        trusted_zone.reddit_trusted_readback,
        trusted_zone.stack_trusted_verify,
        trusted_zone.trusted_quality_report,
        catalog.metadata_catalog,
        catalog.catalog_by_zone,
    ],
    "Streams": [
        daily_files.reddit_daily_stream_to_trusted,
        daily_files.stream_file_outcomes,
        daily_files.stream_daily_keywords,
        listings.stream_posts_upsert,
        listings.stream_topic_daily_counts,
        profiles.stream_favorite_counts,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
