"""Reference implementations of the jobs, using plain Python over lists of rows instead of SQL.

Each job's function shares its name, takes the source tables and yields the expected rows.
"""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq

from ordercast.sources.schemas import FEATURES, TABLE_SCHEMAS

DAY = timedelta(1)
APRIL_1 = date(2017, 4, 1)
MAY_1 = date(2017, 5, 1)
TRAINING = (date(2016, 7, 1), APRIL_1)
SCORING = (date(2016, 8, 1), MAY_1)
APRIL = (APRIL_1, MAY_1)
MAY = (MAY_1, date(2017, 6, 1))
FEBRUARY = (date(2017, 2, 1), date(2017, 2, 28))
LENGTHS = (1, 3, 7, 15, 30, 60, 90)
DATED_BY = ("a_date", "o_date", "comment_create_tm")


def load(data_dir):
    """Load every table as a list of rows, adding the event date of fact rows as ``day``."""

    def to_row(fields):
        day = next((fields[name] for name in DATED_BY if name in fields), None)
        return SimpleNamespace(
            **fields, day=day.date() if isinstance(day, datetime) else day
        )

    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }
    return SimpleNamespace(
        **{name: list(map(to_row, rows)) for name, rows in tables.items()}
    )


def within(rows, start_date, end_date):
    return [row for row in rows if row.day and start_date <= row.day <= end_date]


def by(rows, *names):
    groups = defaultdict(list)
    for row in rows:
        key = tuple(getattr(row, name) for name in names)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def drop_missing(values):
    return [value for value in values if value is not None and value == value]


def total(values):
    return sum(valid_values) if (valid_values := drop_missing(values)) else None


def mean(values):
    return (
        statistics.fmean(valid_values)
        if (valid_values := drop_missing(values))
        else None
    )


def safe_divide(part, whole):
    return part / whole if whole else None


def amount(actions, a_type):
    return total(row.a_num for row in actions if row.a_type == a_type)


def count_comment_levels(comments):
    return [
        sum(row.score_level == level for row in comments) or None for level in (1, 2, 3)
    ]


def order_features(orders):
    if not orders:
        return None, None, None
    area_counts = Counter(drop_missing(row.o_area for row in orders))
    top_area = min(
        area_counts, key=lambda area: (-area_counts[area], area), default=None
    )
    return total(row.o_sku_num for row in orders), top_area, area_counts[top_area]


def get_first_order_dates(orders, window):
    groups = by(within(orders, *window), "user_id")
    return {user: min(row.day for row in rows) for user, rows in groups.items()}


def buyers(tables):
    first_order_dates = get_first_order_dates(tables.user_orders, FEBRUARY)
    return {user: day for user, day in first_order_dates.items() if user is not None}


def listed(tables):
    return {row.user_id: row for row in tables.user_profiles}


def trailing(start_date, end_date):
    return {0: start_date} | {days: end_date - days * DAY for days in LENGTHS}


def features(tables, start_date, end_date, delivered_before=datetime.max):
    actions, orders, comments = (
        by([row for row in rows if row.loaded_at < delivered_before], "user_id")
        for rows in (tables.user_actions, tables.user_orders, tables.user_comments)
    )
    names = [
        "o_sku_sum",
        "o_area",
        "max_count",
        "score_level_1",
        "score_level_2",
        "score_level_3",
    ]
    features_by_user = {}
    for user in listed(tables):
        user_orders = within(orders[user], start_date, end_date)
        user_comments = within(comments[user], start_date, end_date)
        features_by_user[user] = dict(
            zip(
                names,
                [*order_features(user_orders), *count_comment_levels(user_comments)],
                strict=True,
            )
        )
        for days, window_start in trailing(start_date, end_date).items():
            user_actions = within(actions[user], window_start, end_date)
            features_by_user[user] |= {
                f"action_{t}_{days}": amount(user_actions, t) for t in (1, 2)
            }
    return features_by_user


def age_bucket(age):
    if age in (None, 1):
        return {None: -1, 1: 0}[age]
    return 1 + sum(age >= limit for limit in (16, 26, 36, 46, 56))


def weight(position):
    return 1 / (1 + math.log(position))


def credit(error_days):
    return 10 / (10 + error_days**2)


def window_action_sums(tables):
    for user, rows in by(within(tables.user_actions, *TRAINING), "user_id").items():
        if (sums := [amount(rows, 1), amount(rows, 2)]) != [None, None]:
            yield user, *sums


def window_order_features(tables):
    for user, rows in by(within(tables.user_orders, *TRAINING), "user_id").items():
        yield user, *order_features(rows)


def window_comment_counts(tables):
    rated_comments = [
        row
        for row in within(tables.user_comments, *TRAINING)
        if (row.score_level or 0) > 0
    ]
    for user, rows in by(rated_comments, "user_id").items():
        yield user, *count_comment_levels(rows)


def first_purchase_labels(tables):
    first_order_dates = get_first_order_dates(tables.user_orders, APRIL)
    for user in listed(tables):
        day = first_order_dates.pop(user, None)
        yield user, day, int(day is not None)
    if first_order_dates:
        yield None, min(first_order_dates.values()), 1


def late_delivery_feature_gaps(tables):
    as_of_features = features(tables, *TRAINING, datetime(2017, 4, 3))
    final_features = features(tables, *TRAINING)
    for name in FEATURES:
        pairs = [
            (as_of_features[user][name], final_features[user][name])
            for user in final_features
        ]
        pairs = [(old, new) for old, new in pairs if old != new]
        mean_change = mean(
            (new or 0) - (old or 0) for old, new in pairs if name != "o_area"
        )
        yield name, len(pairs), sum(old is None for old, _ in pairs), mean_change


def recency_and_repurchase_gaps(tables, window=TRAINING):
    orders = by(within(tables.user_orders, *window), "user_id")
    actions = by(within(tables.user_actions, *window), "user_id")
    for user in listed(tables):
        order_dates = sorted({row.day for row in orders[user]})
        gaps = [(later - earlier).days for earlier, later in pairwise(order_dates)]
        recency_days = [
            min(((window[1] - row.day).days for row in rows[user]), default=None)
            for rows in (orders, actions)
        ]
        gap_stats = (
            (gaps[-1], mean(gaps), float(statistics.median(gaps)))
            if gaps
            else [None] * 3
        )
        yield user, len(order_dates), *recency_days, *gap_stats


def baseline_list_scores(tables):
    users = list(recency_and_repurchase_gaps(tables, (SCORING[0], MAY_1 - DAY)))
    first_order_dates = get_first_order_dates(tables.user_orders, MAY)
    ranking_rules = {
        "most_order_days": lambda row: (-row[1], row[0]),
        "latest_order": lambda row: (row[2] is None, row[2], row[0]),
        "latest_action": lambda row: (row[3] is None, row[3], row[0]),
    }
    for rule, sort_key in ranking_rules.items():
        hit_weights, date_scores = [], []
        for position, (user, _, recency_days, *_, median_gap) in enumerate(
            sorted(users, key=sort_key), start=1
        ):
            if user in first_order_dates:
                pred_date = (
                    MAY_1 + 15 * DAY
                    if median_gap is None
                    else MAY_1 - DAY - recency_days * DAY + int(median_gap) * DAY
                )
                hit_weights.append(weight(position))
                date_scores.append(
                    credit(
                        (
                            min(max(pred_date, MAY_1), MAY_1 + 30 * DAY)
                            - first_order_dates[user]
                        ).days
                    )
                )
        user_score = sum(hit_weights) / sum(map(weight, range(1, len(users) + 1)))
        yield rule, len(hit_weights), user_score, mean(
            date_scores
        ), 0.4 * user_score + 0.6 * mean(date_scores)


def best_forecast_days(tables):
    def group_days_by_recency(start_date, month):
        groups = defaultdict(list)
        first_order_dates = get_first_order_dates(tables.user_orders, month)
        history = by(within(tables.user_orders, start_date, month[0] - DAY), "user_id")
        for user in first_order_dates.keys() & listed(tables):
            recency_days = min(
                ((month[0] - row.day).days for row in history[user]), default=None
            )
            recency_bucket = recency_days and next(
                (days for days in LENGTHS if recency_days <= days), 0
            )
            groups[recency_bucket].append((first_order_dates[user] - month[0]).days)
        return groups

    def score_forecast(pred_day, actual_days):
        return mean(credit(pred_day - day) for day in actual_days)

    april = group_days_by_recency(TRAINING[0], APRIL)
    may = group_days_by_recency(SCORING[0], MAY)
    for recency_bucket, april_days in april.items():
        date_scores = [
            round(score_forecast(pred_day, april_days), 9) for pred_day in range(31)
        ]
        best_day = date_scores.index(max(date_scores))
        may_days = may[recency_bucket]
        yield recency_bucket, best_day, len(april_days), score_forecast(
            best_day, april_days
        ), len(may_days), score_forecast(best_day, may_days)


def deduplicate_scores(tables):
    return [
        rows[0] for rows in by(tables.outside_scores, "model_name", "user_id").values()
    ]


def blended_outside_scores(tables):
    for user, rows in by(deduplicate_scores(tables), "user_id").items():
        probs = [p for p in drop_missing(row.prob for row in rows) if 0 <= p <= 1]
        odds = math.prod(
            (max(p, 1e-6) / max(1 - p, 1e-6)) ** (1 / len(probs)) for p in probs
        )
        day_estimate = mean(
            abs(d)
            for d in drop_missing(row.day_estimate for row in rows)
            if abs(d) <= 1e6
        )
        yield user, len(probs), odds / (1 + odds) if probs else None, day_estimate


def label_submission_entries(tables):
    """Yield each submission's entries in rank order, with ``weight`` and ``hit`` (order date or None)."""
    for submission_id, rows in by(tables.submissions, "submission_id").items():
        unmatched_buyers, entries = buyers(tables), []
        for position, row in enumerate(
            sorted(rows, key=lambda row: row.list_pos), start=1
        ):
            order_date = unmatched_buyers.pop(row.user_id, None)
            entries.append(
                SimpleNamespace(**vars(row), weight=weight(position), hit=order_date)
            )
        yield submission_id, entries


def submission_score_errors(tables):
    """Yield each submission's score and standard error.

    The variance is the sum of the score's squared derivatives with respect to each user's weight.
    """
    first_order_dates = buyers(tables)

    def compute_score(entries, user_weights):
        hits = [(user_weights[entry.user_id], entry) for entry in entries if entry.hit]
        hit_weight = sum(w * entry.weight for w, entry in hits)
        date_score_sum = sum(
            w * credit((e.pred_date - e.hit).days) for w, e in hits if e.pred_date
        )
        total_weight = sum(
            user_weights[entry.user_id] * entry.weight for entry in entries
        )
        return 0.4 * hit_weight / total_weight + 0.6 * date_score_sum / sum(
            user_weights[user] for user in first_order_dates
        )

    for submission_id, entries in label_submission_entries(tables):
        unit_weights = dict.fromkeys(
            [*first_order_dates, *(entry.user_id for entry in entries)], 1
        )
        # Complex-step differentiation avoids the cancellation error of finite differences.
        gradient = [
            compute_score(entries, unit_weights | {u: 1 + 1e-20j}).imag * 1e20
            for u in drop_missing(unit_weights)
        ]
        yield submission_id, compute_score(entries, unit_weights), math.hypot(*gradient)


def list_length_score_curve(tables):
    for submission_id, entries in label_submission_entries(tables):
        for decile in range(1, 11):
            top_entries = entries[: math.ceil(len(entries) * decile / 10)]
            hit_weights = [entry.weight for entry in top_entries if entry.hit]
            precision_recall = len(hit_weights) / len(top_entries), safe_divide(
                len(hit_weights), len(buyers(tables))
            )
            user_score = sum(hit_weights) / sum(entry.weight for entry in top_entries)
            yield submission_id, decile, len(top_entries), len(
                hit_weights
            ), *precision_recall, user_score


def label_model_predictions(tables):
    """Yield each model's valid probabilities in descending order, paired with the purchase label."""
    valid_scores = [
        row
        for row in deduplicate_scores(tables)
        if row.prob is not None and 0 <= row.prob <= 1
    ]
    first_order_dates = buyers(tables)
    for model, rows in by(valid_scores, "model_name").items():
        ranked = sorted(rows, key=lambda row: (-row.prob, row.user_id))
        yield model, [(row.prob, row.user_id in first_order_dates) for row in ranked]


def threshold_confusion_counts(tables):
    for model, scores in label_model_predictions(tables):
        for percent in range(5, 100, 5):
            counts = Counter((prob >= percent / 100, label) for prob, label in scores)
            f1 = safe_divide(
                2 * counts[1, 1], 2 * counts[1, 1] + counts[1, 0] + counts[0, 1]
            )
            yield model, percent, counts[1, 1], counts[1, 0], counts[0, 1], counts[
                0, 0
            ], f1


def model_ranking_quality(tables):
    for model, scores in label_model_predictions(tables):
        concordance = [
            (p > q) + (p == q) / 2 for p, y in scores if y for q, z in scores if not z
        ]
        log_loss = mean(-math.log(max(p if y else 1 - p, 1e-6)) for p, y in scores)
        brier_score = mean((p - y) ** 2 for p, y in scores)
        yield model, len(scores), sum(y for _, y in scores), mean(
            concordance
        ), log_loss, brier_score


def score_decile_lift(tables):
    for model, scores in label_model_predictions(tables):
        n_buyers = sum(y for _, y in scores)
        cumulative_buyers = 0
        for decile in range(1, 11):
            if decile_scores := [
                s for i, s in enumerate(scores) if 10 * i // len(scores) + 1 == decile
            ]:
                decile_buyers = sum(y for _, y in decile_scores)
                cumulative_buyers = cumulative_buyers + decile_buyers
                rate = decile_buyers / len(decile_scores)
                lift_and_gain = safe_divide(rate * len(scores), n_buyers), safe_divide(
                    cumulative_buyers, n_buyers
                )
                yield model, decile, len(decile_scores), decile_buyers, mean(
                    p for p, _ in decile_scores
                ), rate, *lift_and_gain


def leak_free_training_set(tables):
    names = [f"score_level_{level}" for level in (1, 2, 3)]
    names += ["o_sku_sum", "action_1_0", "action_2_0", "o_area", "max_count"]
    leak_free = features(tables, TRAINING[0], APRIL_1 - DAY)
    overlapping = features(tables, *TRAINING)
    first_order_dates = get_first_order_dates(tables.user_orders, APRIL)
    for user, user_features in leak_free.items():
        has_leakage = any(
            user_features[name] != overlapping[user][name] for name in names
        )
        yield user, *(user_features[name] for name in names), int(
            user in first_order_dates
        ), has_leakage


def trailing_window_long_form(tables):
    for days, window_start in trailing(*TRAINING).items():
        groups = by(
            within(tables.user_actions, window_start, APRIL_1), "user_id", "a_type"
        )
        for (user, a_type), rows in groups.items():
            active_days = len({row.day for row in rows})
            yield user, days, a_type, window_start, len(rows), amount(
                rows, a_type
            ), active_days


def order_comment_trailing_windows(tables):
    rated_comments = [
        row for row in tables.user_comments if row.score_level in (1, 2, 3)
    ]
    for days, window_start in trailing(*TRAINING).items():
        orders = by(within(tables.user_orders, window_start, APRIL_1), "user_id")
        comments = by(within(rated_comments, window_start, APRIL_1), "user_id")
        for user in drop_missing({*orders, *comments}):
            n_orders = len({row.o_id for row in orders[user]})
            yield user, days, n_orders, order_features(orders[user])[
                0
            ], *count_comment_levels(comments[user])


def daily_trailing_action_sums(tables):
    actions = by(tables.user_actions, "user_id")
    for user, day in by(tables.user_actions, "user_id", "day"):
        if user is not None and day:
            windows = [within(actions[user], day - days * DAY, day) for days in LENGTHS]
            yield user, day, *(
                amount(rows, a_type) for a_type in (1, 2) for rows in windows
            )


def order_day_point_in_time_features(tables):
    actions = by(tables.user_actions, "user_id")
    orders = by(tables.user_orders, "user_id")
    for user, day in by(tables.user_orders, "user_id", "day"):
        if user is not None and day:
            windows = [
                within(actions[user], day - days * DAY, day - DAY)
                for days in (7, 30, 90)
            ]
            latest_dates = [
                max(
                    (row.day for row in within(rows[user], date.min, day - DAY)),
                    default=None,
                )
                for rows in (actions, orders)
            ]
            yield user, day, *(
                amount(rows, a_type) for a_type in (1, 2) for rows in windows
            ), *latest_dates


def user_category_features(tables):
    categories = {row.sku_id: row.cate for row in tables.sku_catalog}
    prices = {row.sku_id: row.price for row in tables.sku_catalog}

    def group_by_user_category(rows, window):
        groups = defaultdict(list)
        for row in within(rows, *window):
            groups[row.user_id, categories.get(row.sku_id)].append(row)
        return groups

    actions = group_by_user_category(tables.user_actions, TRAINING)
    orders = group_by_user_category(tables.user_orders, TRAINING)
    label_orders = group_by_user_category(tables.user_orders, APRIL)
    for key in {*actions, *orders}:
        if key[0] is not None:
            first_order_date = min((row.day for row in label_orders[key]), default=None)
            sums = (
                amount(actions[key], 1),
                amount(actions[key], 2),
                order_features(orders[key])[0],
            )
            mean_price = mean(prices.get(row.sku_id) for row in orders[key])
            yield *key, *sums, mean_price, first_order_date, int(
                first_order_date is not None
            )


def merged_features_per_user(tables):
    actions, orders, comments = (
        by(within(rows, *FEBRUARY), "user_id")
        for rows in (tables.user_actions, tables.user_orders, tables.user_comments)
    )
    all_orders = by(tables.user_orders, "user_id")
    for user, profile in listed(tables).items():
        orders_with_quantity = [
            row for row in orders[user] if row.o_sku_num is not None
        ]
        yield (
            user,
            *(int(age_bucket(profile.age) == code) for code in range(-1, 7)),
            *(int(profile.sex == code) for code in range(3)),
            *(int(profile.user_lv_cd == code) for code in range(1, 6)),
            *(amount(actions[user], a_type) or 0 for a_type in (1, 2)),
            *(sum(row.a_type == a_type for row in actions[user]) for a_type in (3, 4)),
            order_features(all_orders[user])[1] or 0,
            len(comments[user]),
            *(
                sum(row.score_level == level for row in comments[user])
                for level in range(-1, 4)
            ),
            min((row.day for row in orders_with_quantity), default=None),
            sum({row.o_sku_num for row in orders_with_quantity}),
        )


def source_quality_report(tables):
    valid_ranges = {
        "age": (1, 120),
        "sex": (0, 2),
        "user_lv_cd": (1, 5),
        "a_type": (1, 2),
    }
    valid_ranges |= {
        "score_level": (-1, 3),
        "a_num": (1, math.inf),
        "o_sku_num": (1, math.inf),
    }

    def is_valid(row, column):
        if column in DATED_BY:
            return date(2016, 5, 1) <= row.day <= row.loaded_at.date()
        min_value, max_value = valid_ranges.get(column, (0, math.inf))
        return min_value <= getattr(row, column) <= max_value

    for table_name in ("user_profiles", "user_orders", "user_actions", "user_comments"):
        rows, columns = getattr(tables, table_name), [
            c for c in TABLE_SCHEMAS[table_name] if c != "loaded_at"
        ]
        row_counts = len(rows), len(rows) - len(by(rows, *columns))
        for column in columns:
            non_null_rows = [row for row in rows if getattr(row, column) is not None]
            n_invalid = sum(not is_valid(row, column) for row in non_null_rows)
            yield table_name, column, *row_counts, len(rows) - len(non_null_rows), len(
                by(non_null_rows, column)
            ), n_invalid


def purchase_rate_by_segment(tables):
    first_order_dates = get_first_order_dates(tables.user_orders, APRIL)
    segments = defaultdict(list)
    for user, row in listed(tables).items():
        user_segments = {
            "age_bucket": age_bucket(row.age),
            "sex": row.sex,
            "user_lv_cd": row.user_lv_cd,
        }
        for segment in [("all", None), *user_segments.items()]:
            segments[segment].append(user)
    for segment, users in segments.items():
        days = [
            (first_order_dates[user] - APRIL_1).days
            for user in users
            if user in first_order_dates
        ]
        yield *segment, len(users), len(days), len(days) / len(users), mean(days)


def feature_label_statistics(tables):
    features_by_user = features(tables, *TRAINING)
    first_order_dates = get_first_order_dates(tables.user_orders, APRIL)
    for name in FEATURES:
        values = drop_missing(row[name] for row in features_by_user.values())
        summary_stats = (
            min(values),
            max(values),
            mean(values),
            statistics.pstdev(values),
        )
        zero_filled = [row[name] or 0 for row in features_by_user.values()]
        correlation = statistics.correlation(
            zero_filled, [user in first_order_dates for user in features_by_user]
        )
        yield name, len(values), len(features_by_user) - len(
            values
        ), *summary_stats, correlation


def feature_drift_report(tables):
    def assign_bin(name, value):
        return (
            value if value is None or name == "o_area" else max(value, 0).bit_length()
        )

    feature_tables = features(tables, *TRAINING), features(tables, *SCORING)
    for name in FEATURES:
        training_bins, scoring_bins = (
            Counter(assign_bin(name, row[name]) for row in t.values())
            for t in feature_tables
        )
        smoothed_total = training_bins.total() + len(training_bins + scoring_bins) / 2
        proportions = [
            (
                (scoring_bins[b] + 0.5) / smoothed_total,
                (training_bins[b] + 0.5) / smoothed_total,
            )
            for b in training_bins + scoring_bins
        ]
        psi = sum((s - t) * math.log(s / t) for s, t in proportions)
        yield name, len(proportions), training_bins[None], scoring_bins[None], psi
