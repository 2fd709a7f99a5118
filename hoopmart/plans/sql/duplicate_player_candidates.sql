WITH named AS (
    SELECT player_id, from_year, trim(regexp_replace(lower(display_first_last), ' +', ' ', 'g'), ' ') AS name
    FROM players
    WHERE NOT regexp_full_match(name, '[0-9]*')
), patterns AS (
    -- A name with a wildcard that stands for one of its characters, or between two of them.
    SELECT *, unnest(flatten(
        [[[name[:i], name[i + 1:]], [name[:i], name[i + 2:]]] FOR i IN range(length(name) + 1)]
    )) AS pattern
    FROM named
)
SELECT DISTINCT one.player_id, other.player_id AS other_player_id, from_year, (one.name <> other.name)::INTEGER AS edits
FROM patterns AS one JOIN patterns AS other USING (from_year, pattern)
WHERE one.player_id < other.player_id
