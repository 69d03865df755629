"""DuckDB reference queries for the graph jobs."""

GRAPH_CTES = """
    WITH RECURSIVE edges AS (SELECT DISTINCT src, dst FROM task_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
    tasks AS (SELECT task_id FROM task_list UNION SELECT src FROM edges UNION SELECT dst FROM edges),
    jobs AS (SELECT DISTINCT job_id, goal_id FROM task_jobs WHERE goal_id IS NOT NULL),
    questions AS (
        SELECT DISTINCT job_id, start_id, goal_id FROM task_jobs WHERE start_id IS NOT NULL AND goal_id IS NOT NULL),
    leads AS (FROM edges UNION SELECT leads.src, edges.dst FROM leads JOIN edges ON leads.dst = edges.src),
    leads_or_is AS (
        SELECT * FROM leads UNION SELECT task_id, task_id FROM tasks UNION SELECT goal_id, goal_id FROM jobs),
    cyclic AS (SELECT src AS task_id FROM leads WHERE src = dst)"""

_ROUTE_CTES = f"""{GRAPH_CTES},
    walks AS (
        SELECT *, [start_id] AS route FROM questions
        UNION ALL SELECT job_id, start_id, goal_id, list_append(route, dst) FROM walks JOIN edges ON src = route[-1]
        WHERE src != goal_id AND NOT list_contains(route, dst)),
    routes AS (SELECT *, array_to_string(route, '>') AS task_path, len(route) - 1 AS hops FROM walks)"""

PLAN_CTES = f"""{GRAPH_CTES},
    pending AS (
        SELECT job_id, goal_id, src AS task_id FROM jobs JOIN leads_or_is ON dst = goal_id
        EXCEPT SELECT job_id, goal_id, src FROM questions JOIN leads ON dst = start_id),
    runnable AS (
        SELECT * FROM pending QUALIFY NOT bool_or(task_id IN (FROM cyclic)) OVER (PARTITION BY job_id, goal_id)),
    chains AS (
        SELECT job_id, goal_id, [task_id] AS route FROM runnable
        UNION ALL SELECT chains.job_id, chains.goal_id, min(list_append(route, dst))
        FROM chains JOIN edges ON src = route[-1]
        JOIN runnable ON runnable.job_id = chains.job_id AND runnable.goal_id = chains.goal_id AND task_id = dst
        GROUP BY chains.job_id, chains.goal_id, dst),
    levelled AS (
        SELECT job_id, goal_id, route[-1] AS task_id, max(len(route)) - 1 AS task_level FROM chains GROUP BY ALL),
    ordered AS (
        SELECT * FROM pending LEFT JOIN (
            SELECT *, row_number() OVER (PARTITION BY job_id, goal_id ORDER BY task_level, task_id) AS step
            FROM levelled
        ) USING (job_id, goal_id, task_id))"""

CHECKED_EDGES = """
    SELECT src, dst, count(*) AS copies, src IN (FROM task_list) AS src_listed, dst IN (FROM task_list) AS dst_listed,
           src = dst AS self_loop
    FROM task_edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst"""

SUCCESSORS = f"{GRAPH_CTES} SELECT DISTINCT job_id, start_id, dst AS task_id FROM task_jobs JOIN edges ON src = start_id"

ALL_PATHS = (
    f"{_ROUTE_CTES} SELECT * EXCLUDE (route) FROM routes WHERE route[-1] = goal_id"
)

DEAD_ENDS = f"""{_ROUTE_CTES}
    SELECT * EXCLUDE (route) FROM routes WHERE route[-1] != goal_id AND route[-1] NOT IN (SELECT src FROM edges)"""

SHORTEST_PATHS = f"""{_ROUTE_CTES}
    SELECT * FROM questions LEFT JOIN (
        SELECT * EXCLUDE (route) FROM routes WHERE route[-1] = goal_id
        QUALIFY row_number() OVER (PARTITION BY job_id, start_id, goal_id ORDER BY hops, route) = 1
    ) USING (job_id, start_id, goal_id)"""

PATH_COUNTS = f"""{_ROUTE_CTES},
    on_the_way AS (SELECT routes.* FROM routes JOIN leads_or_is ON src = route[-1] AND dst = goal_id),
    circling AS (
        SELECT DISTINCT job_id, start_id, goal_id, true AS has_cycle FROM on_the_way JOIN edges ON src = route[-1]
        WHERE src != goal_id AND list_contains(route, dst))
    SELECT job_id, start_id, goal_id, count(DISTINCT route[-1]) AS corridor_tasks,
           if(has_cycle, NULL, count(*) FILTER (route[-1] = goal_id)) AS path_count,
           if(has_cycle, NULL, max(hops)) AS max_hops
    FROM questions
    LEFT JOIN on_the_way USING (job_id, start_id, goal_id) LEFT JOIN circling USING (job_id, start_id, goal_id)
    GROUP BY job_id, start_id, goal_id, has_cycle"""

PREREQUISITES = f"""{GRAPH_CTES},
    walks AS (
        SELECT DISTINCT goal_id, [goal_id] AS route FROM jobs
        UNION ALL SELECT goal_id, min(list_append(route, src)) FROM walks JOIN edges ON dst = route[-1]
        WHERE NOT list_contains(route, src) GROUP BY goal_id, src)
    SELECT job_id, goal_id, route[-1] AS task_id, min(len(route)) - 1 AS hops
    FROM jobs JOIN walks USING (goal_id) WHERE len(route) > 1 GROUP BY ALL"""

PENDING_TASKS = f"""{PLAN_CTES}
    SELECT *, [job_id, task_id, goal_id] IN (SELECT [job_id, start_id, goal_id] FROM questions) AS is_start
    FROM pending"""

TASK_ORDER = f"{PLAN_CTES} SELECT * FROM ordered"

CRITICAL_CHAINS = f"""{PLAN_CTES},
    longest AS (SELECT job_id, goal_id, first(route ORDER BY len(route) DESC, route) AS route FROM chains GROUP BY ALL),
    widths AS (SELECT job_id, goal_id, task_level, count(*) AS width FROM levelled GROUP BY ALL)
    SELECT job_id, goal_id, sum(width)::BIGINT AS task_count, array_to_string(route, '>') AS chain,
           len(route) AS chain_tasks, max(width) AS widest_level
    FROM longest JOIN widths USING (job_id, goal_id) GROUP BY job_id, goal_id, route"""

RESUME_PLAN = f"""{GRAPH_CTES},
    done AS (SELECT task_id FROM task_runs WHERE run_state = 'completed' AND task_id IS NOT NULL),
    open_edges AS (SELECT * FROM edges WHERE src NOT IN (FROM done) AND dst NOT IN (FROM done)),
    open_leads AS (
        SELECT * FROM open_edges
        UNION SELECT open_leads.src, open_edges.dst FROM open_leads JOIN open_edges ON open_leads.dst = open_edges.src),
    needed AS (
        SELECT job_id, goal_id, goal_id AS task_id FROM jobs WHERE goal_id NOT IN (FROM done)
        UNION SELECT job_id, goal_id, src FROM jobs JOIN open_leads ON dst = goal_id),
    stuck AS (SELECT dst FROM open_leads WHERE src IN (SELECT src FROM open_leads WHERE src = dst)),
    depths AS (
        SELECT task_id, 0::BIGINT AS depth FROM needed WHERE task_id NOT IN (FROM stuck)
        UNION SELECT dst, depth + 1 FROM depths JOIN open_edges ON src = task_id WHERE dst NOT IN (FROM stuck))
    SELECT task_id, count(DISTINCT [job_id, goal_id]) AS job_count, max(depth) AS wave
    FROM needed LEFT JOIN depths USING (task_id) GROUP BY task_id"""

ORDER_VIOLATIONS = f"""{GRAPH_CTES}
    SELECT src, dst,
           (SELECT min(event_at) FROM task_runs WHERE task_id = dst AND run_state = 'started') AS dst_started_at,
           (SELECT min(event_at) FROM task_runs WHERE task_id = src AND run_state = 'completed') AS src_completed_at
    FROM edges WHERE src != dst AND dst_started_at < coalesce(src_completed_at, 'infinity')"""

CYCLE_GROUPS = f"""{GRAPH_CTES}
    SELECT there.src AS task_id, min(there.dst) AS cycle_id, count(*) AS cycle_size
    FROM leads there JOIN leads back ON there.src = back.dst AND there.dst = back.src GROUP BY there.src"""

TASK_LEVELS = f"""{GRAPH_CTES},
    stuck AS (SELECT dst FROM leads WHERE src IN (FROM cyclic)),
    depths AS (
        SELECT task_id, 0::BIGINT AS depth FROM tasks WHERE task_id NOT IN (FROM stuck)
        UNION SELECT dst, depth + 1 FROM depths JOIN edges ON src = task_id WHERE dst NOT IN (FROM stuck))
    SELECT task_id, max(depth) AS task_level, max(depth) IS NULL AS blocked
    FROM tasks LEFT JOIN depths USING (task_id) GROUP BY task_id"""

COMPONENTS = f"""{GRAPH_CTES},
    both_ways AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
    joined AS (
        SELECT task_id AS lowest, task_id FROM tasks
        UNION SELECT lowest, dst FROM joined JOIN both_ways ON src = task_id WHERE lowest < dst)
    SELECT task_id, min(lowest) AS component_id, count(*) OVER (PARTITION BY min(lowest)) AS component_size
    FROM joined GROUP BY task_id"""

DOWNSTREAM_IMPACT = f"""{GRAPH_CTES}
    SELECT task_id,
           (SELECT count(*) FROM edges WHERE src = task_id AND dst != src) AS direct_dependents,
           (SELECT count(*) FROM leads WHERE src = task_id AND dst != src) AS all_dependents,
           (SELECT count(*) FROM leads_or_is JOIN jobs ON dst = goal_id WHERE src = task_id) AS affected_jobs
    FROM tasks"""

REDUNDANT_EDGES = f"""{GRAPH_CTES},
    walks AS (
        SELECT [dst, src] AS route FROM edges WHERE src != dst
        UNION ALL SELECT min(list_append(route, src)) FROM walks JOIN edges ON dst = route[-1]
        WHERE NOT list_contains(route, src) GROUP BY route[1], route[2], src)
    SELECT src, dst, min(len(route)) - 1 AS detour_hops
    FROM edges JOIN walks ON dst = route[1] AND src = route[-1] WHERE len(route) > 2 GROUP BY src, dst"""
