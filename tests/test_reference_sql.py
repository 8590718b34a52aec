"""Every query with a SQL statement matches DuckDB on the same tables.

The ``odd`` tables carry nulls, copies and repeated keys; sf0.01 is the
regular data.  Comparison is on multisets of rows.
"""

from __future__ import annotations

import pytest

from loglens.plans import agent, cell, clicks, game, geoip, history, movement, people, players, shop, topic, traffic
from loglens.streaming import activity
from loglens.streaming import jobs as streams
from tests.compare import assert_same_rows

CASES = [
    ("parse_cell_log", cell.run_parse_cell_log, cell.PARSE_CELL_LOG_SQL),
    ("signed_cell_events", cell.run_signed_cell_events, cell.SIGNED_CELL_EVENTS_SQL),
    ("site_dwell", cell.run_site_dwell, cell.SITE_DWELL_SQL),
    ("site_dwell_packed", cell.run_site_dwell_packed, cell.SITE_DWELL_PACKED_SQL),
    ("top_sites_per_phone", cell.run_top_sites_per_phone, cell.TOP_SITES_PER_PHONE_SQL),
    ("top_sites_with_coords", cell.run_top_sites_with_coords, cell.TOP_SITES_WITH_COORDS_SQL),
    ("dwell_with_coords", cell.run_dwell_with_coords, cell.DWELL_WITH_COORDS_SQL),
    ("phone_site_lists", cell.run_phone_site_lists, cell.PHONE_SITE_LISTS_SQL),
    ("site_visits_paired", cell.run_site_visits_paired, cell.SITE_VISITS_PAIRED_SQL),
    ("cell_log_late_lines", cell.run_cell_log_late_lines, cell.CELL_LOG_LATE_LINES_SQL),
    ("file_line_counts", cell.run_file_line_counts, cell.FILE_LINE_COUNTS_SQL),
    ("cell_log_rejects", cell.run_cell_log_rejects, cell.CELL_LOG_REJECTS_SQL),
    ("unlisted_sites", cell.run_unlisted_sites, cell.UNLISTED_SITES_SQL),
    ("site_hourly_phones", cell.run_site_hourly_phones, cell.SITE_HOURLY_PHONES_SQL),
    ("parse_url_log", clicks.run_parse_url_log, clicks.PARSE_URL_LOG_SQL),
    ("url_hits", clicks.run_url_hits, clicks.URL_HITS_SQL),
    ("top_urls_per_host", clicks.run_top_urls_per_host, clicks.TOP_URLS_PER_HOST_SQL),
    ("top_urls_per_host_folders", clicks.run_top_urls_per_host_folders,
     clicks.TOP_URLS_PER_HOST_SQL),
    ("top_urls_for_hosts", clicks.run_top_urls_for_hosts, clicks.TOP_URLS_FOR_HOSTS_SQL),
    ("top_urls_overall", clicks.run_top_urls_overall, clicks.TOP_URLS_OVERALL_SQL),
    ("distinct_hosts", clicks.run_distinct_hosts, clicks.DISTINCT_HOSTS_SQL),
    ("host_daily_hits", clicks.run_host_daily_hits, clicks.HOST_DAILY_HITS_SQL),
    ("route_groups", clicks.run_route_groups, clicks.ROUTE_GROUPS_SQL),
    ("parse_ip_rules", geoip.run_parse_ip_rules, geoip.PARSE_IP_RULES_SQL),
    ("parse_access_log", geoip.run_parse_access_log, geoip.PARSE_ACCESS_LOG_SQL),
    ("access_with_province", geoip.run_access_with_province, geoip.ACCESS_WITH_PROVINCE_SQL),
    ("province_hits_to_db", geoip.run_province_hits_to_db, geoip.PROVINCE_HITS_SQL),
    ("province_daily_hits", geoip.run_province_daily_hits, geoip.PROVINCE_DAILY_HITS_SQL),
    ("ip_range_gaps", geoip.run_ip_range_gaps, geoip.IP_RANGE_GAPS_SQL),
    ("host_daily_traffic", geoip.run_host_daily_traffic, geoip.HOST_DAILY_TRAFFIC_SQL),
    ("web_sessions", geoip.run_web_sessions, geoip.WEB_SESSIONS_SQL),
    ("province_top_hosts", geoip.run_province_top_hosts, geoip.PROVINCE_TOP_HOSTS_SQL),
    ("home_work_sites", movement.run_home_work_sites, movement.HOME_WORK_SITES_SQL),
    ("site_moves", movement.run_site_moves, movement.SITE_MOVES_SQL),
    ("impossible_trips", movement.run_impossible_trips, movement.IMPOSSIBLE_TRIPS_SQL),
    ("site_peak_phones", movement.run_site_peak_phones, movement.SITE_PEAK_PHONES_SQL),
    ("phone_contacts", movement.run_phone_contacts, movement.PHONE_CONTACTS_SQL),
    ("cell_history_load", history.run_cell_history_load, history.CELL_HISTORY_SQL),
    ("traffic_subtotals", traffic.run_traffic_subtotals, traffic.TRAFFIC_SUBTOTALS_SQL),
    ("signup_funnel", players.run_signup_funnel, players.SIGNUP_FUNNEL_SQL),
    ("login_before_item_use", players.run_login_before_item_use, players.LOGIN_BEFORE_ITEM_USE_SQL),
    ("agent_delivery_audit", agent.run_agent_delivery_audit, agent.AGENT_DELIVERY_AUDIT_SQL),
    ("parse_game_log", game.run_parse_game_log, game.PARSE_GAME_LOG_SQL),
    ("game_events_of_kinds", game.run_game_events_of_kinds, game.GAME_EVENTS_OF_KINDS_SQL),
    ("game_events_in_range", game.run_game_events_in_range, game.GAME_EVENTS_IN_RANGE_SQL),
    ("game_event_day_bounds", game.run_game_event_day_bounds, game.GAME_EVENT_DAY_BOUNDS_SQL),
    ("daily_new_users", game.run_daily_new_users, game.DAILY_NEW_USERS_SQL),
    ("daily_active_users", game.run_daily_active_users, game.DAILY_ACTIVE_USERS_SQL),
    ("next_day_retention", game.run_next_day_retention, game.NEXT_DAY_RETENTION_SQL),
    ("game_daily_kpis", game.run_game_daily_kpis, game.GAME_DAILY_KPIS_SQL),
    ("retained_cohort_rows", game.run_retained_cohort_rows, game.RETAINED_COHORT_ROWS_SQL),
    ("retention_curve", game.run_retention_curve, game.RETENTION_CURVE_SQL),
    ("game_sessions", game.run_game_sessions, game.GAME_SESSIONS_SQL),
    ("parse_item_uses", topic.run_parse_item_uses, topic.PARSE_ITEM_USES_SQL),
    ("item_daily_uses", topic.run_item_daily_uses, topic.ITEM_DAILY_USES_SQL),
    ("topic_offset_audit", topic.run_topic_offset_audit, topic.TOPIC_OFFSET_AUDIT_SQL),
    ("topic_lateness", topic.run_topic_lateness, topic.TOPIC_LATENESS_SQL),
    ("item_bursts_batch", topic.run_item_bursts_batch, topic.ITEM_BURSTS_SQL),
    ("person_to_json", people.run_person_to_json, people.PERSON_TO_JSON_SQL),
    ("person_rejects", people.run_person_rejects, people.PERSON_REJECTS_SQL),
    ("person_preview", people.run_person_preview, people.PERSON_PREVIEW_SQL),
    ("price_docs_to_kv", shop.run_price_docs_to_kv, shop.PRICE_DOCS_SQL),
]

STREAM_CASES = [
    ("stream_site_dwell", streams.run_stream_site_dwell, cell.SITE_DWELL_SQL),
    ("hourly_top_urls_per_host", streams.run_hourly_top_urls_per_host,
     clicks.HOURLY_TOP_URLS_PER_HOST_SQL),
    ("stream_province_hits", streams.run_stream_province_hits, geoip.PROVINCE_HITS_SQL),
    ("user_last_login", streams.run_user_last_login, game.USER_LAST_LOGIN_SQL),
    ("stream_daily_active_users", streams.run_stream_daily_active_users,
     game.STREAM_DAILY_ACTIVE_USERS_SQL),
    ("item_burst_alerts", streams.run_item_burst_alerts, topic.ITEM_BURSTS_SQL),
    ("topic_resume_after_expiry", streams.run_topic_resume_after_expiry, topic.TOPIC_RESUME_SQL),
    ("silent_players", activity.run_silent_players, activity.SILENT_PLAYERS_SQL),
    ("click_landings", activity.run_click_landings, activity.CLICK_LANDINGS_SQL),
    ("alert_keys_after_replay", streams.run_alert_keys_after_replay, topic.ALERT_KEYS_SQL),
]

KEY_QUERIES = {"top_sites_with_coords", "site_dwell", "top_urls_per_host", "province_hits_to_db",
               "game_daily_kpis", "item_bursts_batch", "retention_curve", "ip_range_gaps",
               "host_daily_traffic", "agent_delivery_audit", "web_sessions", "province_top_hosts",
               "home_work_sites", "site_moves", "impossible_trips"}


@pytest.mark.parametrize("name,job,sql", CASES + STREAM_CASES, ids=[c[0] for c in CASES + STREAM_CASES])
def test_odd_tables(spark, odd, name, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in KEY_QUERIES],
                         ids=[c[0] for c in CASES if c[0] in KEY_QUERIES])
def test_regular_tables(spark, sf001, name, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql) > 0
