"""Slow single-machine reference implementations of the statistics and models."""

import math
from collections import Counter
from functools import cache
from statistics import NormalDist, fmean, median, variance

import numpy as np

STANDARD_NORMAL = NormalDist()


def mean(values: list[float]) -> float | None:
    return fmean(values) if values else None


def student_t_p_value(t: float, df: float) -> float:
    """Return the two-sided p-value by numerically integrating the tail of Student's t density."""
    grid = np.linspace(-40, 40, 16_001)
    x = abs(t) + np.exp(grid)
    log_norm = (
        math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - math.log(df * math.pi) / 2
    )
    density = np.exp(log_norm - (df + 1) / 2 * np.log1p(x * x / df))
    return float(2 * np.trapezoid(density * np.exp(grid), grid))


def welch(yes: list[float], no: list[float]) -> dict:
    if min(len(yes), len(no)) < 2 or len(set(yes)) == len(set(no)) == 1:
        return {"t": None, "df": None, "p_value": None}
    a = variance(yes) / len(yes)
    b = variance(no) / len(no)
    t = (fmean(yes) - fmean(no)) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (len(yes) - 1) + b * b / (len(no) - 1))
    return {"t": t, "df": df, "p_value": student_t_p_value(t, df)}


def levene(yes: list[float], no: list[float]) -> dict:
    deviations = [np.abs(np.subtract(arm, median(arm))) for arm in (yes, no) if arm]
    if len(deviations) < 2 or all(np.ptp(arm) < 1e-12 for arm in deviations):
        return {"w": None, "p_value": None}
    pooled = np.concatenate(deviations)
    ss_between = sum(len(arm) * (arm.mean() - pooled.mean()) ** 2 for arm in deviations)
    w = float(
        ss_between / sum(len(arm) * arm.var() for arm in deviations) * (len(pooled) - 2)
    )
    return {"w": w, "p_value": student_t_p_value(math.sqrt(w), len(pooled) - 2)}


@cache
def u_distribution(m: int, n: int) -> np.ndarray:
    """Return the null distribution of U, by recurrence on which arm holds the largest value."""
    row = [np.ones(1)] * (n + 1)
    for i in range(1, m + 1):
        for j in range(1, n + 1):
            row[j] = (i * np.pad(row[j], (j, 0)) + j * np.pad(row[j - 1], (0, i))) / (
                i + j
            )
    return row[n]


def u_statistic(yes: list[float], no: list[float]) -> float:
    no = np.array(no)
    return float(sum(np.sum(value > no) + np.sum(value == no) / 2 for value in yes))


def mann_whitney(yes: list[float], no: list[float]) -> dict:
    m = len(yes)
    n = len(no)
    u = u_statistic(yes, no)
    ties = Counter(yes + no).values()
    if not m * n or len(ties) == 1:
        return {"u": u, "p_value": None, "method": None}
    if len(ties) == m + n and min(m, n) <= 8:
        tail = u_distribution(*sorted((m, n)))[: int(min(u, m * n - u)) + 1].sum()
        return {"u": u, "p_value": min(1.0, 2 * float(tail)), "method": "exact"}
    null_variance = (
        m * n / 12 * (m + n + 1 - sum(t**3 - t for t in ties) / (m + n) / (m + n - 1))
    )
    z = (abs(u - m * n / 2) - 0.5) / math.sqrt(null_variance)
    return {
        "u": u,
        "p_value": min(1.0, math.erfc(z / math.sqrt(2))),
        "method": "asymptotic",
    }


def mid_ranks(values: list[float]) -> np.ndarray:
    x = np.array(values)
    return np.array([np.sum(x < value) + (np.sum(x == value) + 1) / 2 for value in x])


def z_test(deviation: float, null_variance: float) -> dict:
    z = float(deviation / math.sqrt(null_variance))
    return {"z": z, "p_value": math.erfc(abs(z) / math.sqrt(2))}


def van_elteren(strata: list[tuple[list[float], list[float]]]) -> dict:
    """Test the responders' summed rank scores against a within-stratum permutation null."""
    deviation = null_variance = 0.0
    for yes, no in strata:
        scores = mid_ranks(yes + no) / (len(yes + no) + 1)
        deviation += np.sum(scores[: len(yes)] - 0.5)
        null_variance += len(yes) * len(no) / len(scores) * scores.var(ddof=1)
    return z_test(deviation, null_variance)


def signed_rank(differences: list[float]) -> dict:
    """Run the Wilcoxon signed-rank test: the positive rank sum against a random-sign null."""
    ranks = mid_ranks(np.abs(differences))
    is_positive = np.array(differences) > 0
    stats = {
        "rises": int(is_positive.sum()),
        "falls": int((~is_positive).sum()),
        "w": float(ranks[is_positive].sum()),
    }
    deviation = stats["w"] - ranks.sum() / 2
    result = stats | z_test(deviation, np.sum(ranks**2) / 4) | {"method": "asymptotic"}
    if len(ranks) > 50:
        return result
    null_counts = Counter([-ranks.sum() / 2])
    for rank in ranks:
        null_counts += Counter(
            {total + rank: count for total, count in null_counts.items()}
        )
    n_extreme = sum(
        count for total, count in null_counts.items() if abs(total) >= abs(deviation)
    )
    return result | {"p_value": n_extreme / 2 ** len(ranks), "method": "exact"}


def clustered_slope(
    x: list[bool], y: list[float], clusters: list[str]
) -> tuple[float, float]:
    """Return the least-squares slope and its cluster-robust (sandwich) standard error."""
    design = np.column_stack([np.ones(len(x)), x])
    cluster_ids = np.array(clusters, object)
    xtx_inv = np.linalg.inv(design.T @ design)
    coefficients = xtx_inv @ design.T @ y
    scores = design * (y - design @ coefficients)[:, None]
    sums = np.array(
        [scores[cluster_ids == cluster].sum(axis=0) for cluster in set(clusters)]
    )
    covariance = xtx_inv @ sums.T @ sums @ xtx_inv * len(sums) / (len(sums) - 1)
    return float(coefficients[1]), math.sqrt(covariance[1, 1])


def shapiro_wilk(values: list[float]) -> dict:
    n, x = len(values), np.sort(values)
    if n < 3 or x[0] == x[-1]:
        return {"w": None, "p_value": None}
    poly = np.polynomial.polynomial.polyval
    m = np.array(
        [STANDARD_NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    a = m / np.linalg.norm(m)
    if n > 3:
        a[-1] += poly(n**-0.5, [0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056])
        a[-2] += poly(n**-0.5, [0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633])
        k = 2 if n > 5 else 1
        a[:k] = -a[::-1][:k]
        a[k:-k] = (
            m[k:-k] / np.linalg.norm(m[k:-k]) * math.sqrt(1 - 2 * np.sum(a[:k] ** 2))
        )
    w = min(float((a @ x) ** 2 / (n * x.var())), 1.0)
    if n == 3:
        return {
            "w": w,
            "p_value": max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3)),
        }
    if n <= 11:
        y = -math.log(0.459 * n - 2.273 - math.log1p(-w))
        mu = poly(n, [0.544, -0.39978, 0.025054, -0.0006714])
        sigma = math.exp(poly(n, [1.3822, -0.77857, 0.062767, -0.0020322]))
    else:
        y = math.log1p(-w)
        mu = poly(math.log(n), [-1.5861, -0.31082, -0.083751, 0.0038915])
        sigma = math.exp(poly(math.log(n), [-0.4803, -0.082676, 0.0030302]))
    return {"w": w, "p_value": math.erfc((y - mu) / sigma / math.sqrt(2)) / 2}


def q_values(p_values: list[float | None]) -> list[float | None]:
    sorted_p = np.sort([p for p in p_values if p is not None])
    adjusted = sorted_p * len(sorted_p) / np.arange(1, len(sorted_p) + 1)
    return [
        None if p is None else float(adjusted[sorted_p >= p].min()) for p in p_values
    ]


def roc_auc_and_average_precision(
    labels: list[int], scores: list[float]
) -> tuple[float, float]:
    """Return the ROC-AUC and average precision."""
    labels, scores = np.array(labels), np.array(scores)
    yes, no = scores[labels == 1], scores[labels == 0]
    precision = fmean(labels[scores >= score].mean() for score in yes)
    return u_statistic(yes, no) / len(yes) / len(no), precision


def fit_standard_scaler(x: np.ndarray):
    """Return a function that standardises rows using the column statistics of ``x``."""
    varies = np.ptp(x, axis=0) > 0
    centre = np.where(varies, x.mean(axis=0), x[0])
    scale = np.where(varies, x.std(axis=0), 1)
    return lambda rows: (rows - centre) / scale


def logistic_weights(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit the intercept and L2-regularised coefficients using the fixed Hessian bound of 1/4."""
    design = np.column_stack([np.ones(len(z)), z])
    penalty = np.diag([0.0] + [1.0] * z.shape[1])
    inverse_bound = np.linalg.inv(design.T @ design / 4 + penalty)
    w = np.zeros(len(penalty))
    while True:
        step = inverse_bound @ (
            design.T @ (1 / (1 + np.exp(-design @ w)) - y) + penalty @ w
        )
        w -= step
        if np.abs(step).max() < 1e-12:
            return w


def logistic_probabilities(
    x_train: np.ndarray, y: np.ndarray, x_test: np.ndarray
) -> list:
    if len(set(y)) < 2:
        return [None] * len(x_test)
    scale = fit_standard_scaler(x_train)
    w = logistic_weights(scale(x_train), y)
    return (1 / (1 + np.exp(-w[0] - scale(x_test) @ w[1:]))).tolist()


def kmeans_inertia(z: np.ndarray, k: int, n_init: int = 100) -> float:
    """Return the lowest inertia over ``n_init`` k-means++ runs, approximating the optimum."""
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(n_init):
        centroids = z[[rng.integers(len(z))]]
        while len(centroids) < k:
            sq_dists = ((z[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, z[rng.choice(len(z), p=sq_dists / sq_dists.sum())]]
            )
        for _ in range(300):
            sq_dists = ((z[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_dists.argmin(axis=1)
            prev_centroids = centroids.copy()
            for cluster in set(labels):
                centroids[cluster] = z[labels == cluster].mean(axis=0)
            if np.sum((centroids - prev_centroids) ** 2) < 1e-4:
                break
        best_inertia = min(best_inertia, float(((z - centroids[labels]) ** 2).sum()))
    return best_inertia


def forest(x, y, x_test, n_trees=100, max_depth=6, min_split=2, min_leaf=1):
    """Fit an exact-split Gini random forest; return test probabilities and feature importances."""
    rng = np.random.default_rng(0)
    probabilities = np.zeros(len(x_test))
    importances = np.zeros(x.shape[1])

    def gini(yes, total):
        return 2 * yes * (total - yes) / total

    def build_node(train_idx, test_idx, depth):
        total = weights[train_idx].sum()
        yes = weights[train_idx] @ y[train_idx]
        best_split = (-math.inf, 0, 0.0)
        if (
            depth < max_depth
            and len(train_idx) >= min_split
            and len(set(y[train_idx])) > 1
        ):
            for feature in rng.choice(x.shape[1], 2, replace=False):
                order = train_idx[np.argsort(x[train_idx, feature])]
                values = x[order, feature]
                size = np.arange(1, len(order))
                left = weights[order].cumsum()[:-1]
                left_yes = (weights * y)[order].cumsum()[:-1]
                gain = (
                    gini(yes, total)
                    - gini(left_yes, left)
                    - gini(yes - left_yes, total - left)
                )
                gain[
                    (np.diff(values) == 0) | (np.minimum(size, size[::-1]) < min_leaf)
                ] = -np.inf
                idx = gain.argmax()
                best_split = max(
                    best_split, (gain[idx], feature, values[idx : idx + 2].mean())
                )
        gain, feature, threshold = best_split
        if gain == -math.inf:
            probabilities[test_idx] += yes / total / n_trees
            return
        gains[feature] += gain
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[train_idx, feature], threshold)
            test_mask = compare(x_test[test_idx, feature], threshold)
            build_node(train_idx[train_mask], test_idx[test_mask], depth + 1)

    for _ in range(n_trees):
        bootstrap_counts = np.bincount(
            rng.integers(len(x), size=len(x)), minlength=len(x)
        )
        weights, gains = bootstrap_counts / np.bincount(y)[y], np.zeros(x.shape[1])
        build_node(np.flatnonzero(bootstrap_counts), np.arange(len(x_test)), 0)
        importances += gains / gains.sum() / n_trees
    return probabilities, importances


def decision_tree(columns: dict, y: np.ndarray, max_depth: int = 6) -> list[dict]:
    """Return the nodes of a class-balanced Gini tree, trying every midpoint of every feature."""
    if len(set(y)) < 2:
        return []
    weights, nodes = 1 / np.bincount(y)[y], []

    def impurity(masks: np.ndarray) -> np.ndarray:
        total = masks @ weights
        yes = masks @ (weights * y)
        return 2 * yes * (total - yes) / total

    def build_node(node: int, mask: np.ndarray) -> None:
        depth, splits = node.bit_length() - 1, []
        for name, column in (
            columns.items() if depth < max_depth and np.ptp(y[mask]) else ()
        ):
            values = np.unique(column[mask])
            midpoints = (values[1:] + values[:-1]) / 2
            left = np.asarray(column) <= midpoints[:, None]
            impurities = (impurity(mask & left) + impurity(mask & ~left)) / weights[
                mask
            ].sum()
            splits += [
                (value, name, float(mid)) for value, mid in zip(impurities, midpoints)
            ]
        min_impurity = min(splits, default=[0])[0]
        best_splits = [
            split[1:] for split in splits if split[0] <= min_impurity + 1e-12
        ]
        name, threshold = min(best_splits, default=(None, None))
        probability = float(weights[mask] @ y[mask] / weights[mask].sum())
        counts = {"n_yes": int(y[mask].sum()), "n_no": int((1 - y[mask]).sum())}
        rule = {"feature": name, "threshold": threshold}
        nodes.append(
            {"node": node, "depth": depth, "probability": probability} | rule | counts
        )
        if name:
            left = np.asarray(columns[name]) <= threshold
            build_node(2 * node, mask & left)
            build_node(2 * node + 1, mask & ~left)

    build_node(1, np.ones(len(y), bool))
    return nodes


def parse_csv_records(text: str) -> list[tuple[int, list[str] | None]]:
    """Return (start line, fields) per record. A malformed record gets None and stops parsing."""
    records = []
    fields = [""]
    state = "start"
    start_line = 1
    line = 1
    for character in text + "\n":
        line += character == "\n"
        if state == "quoted" and character == '"':
            state = "shut"
        elif state == "quoted":
            fields[-1] += character
        elif character == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + '"' * (state == "shut")
        elif character == ",":
            state, fields = "start", [*fields, ""]
        elif character == "\n":
            records.append((start_line, fields))
            state, fields, start_line = "start", [""], line
        elif state == "shut":
            break
        else:
            state, fields[-1] = "plain", fields[-1] + character
    return records if state == "start" else [*records, (start_line, None)]
