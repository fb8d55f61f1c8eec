"""SQL fragments shared by the reference queries (DuckDB dialect)."""

from collections.abc import Iterable

from panelmart.study import DECADE, PANEL_YEARS, STUDY, TRUSTED_YEARS, measure_name


def names(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals. The strings must not contain quotes."""
    return ", ".join(f"'{value}'" for value in values)


def render_per_year(template: str, years: Iterable[int], separator: str = ", ") -> str:
    """Render the template once per year, substituting the year for `{y}`, and join the results."""
    return separator.join(template.replace("{y}", str(year)) for year in years)


def mean_of(years: range) -> str:
    """Build SQL for the row-wise mean as a 32-bit float, which is null if any year is null."""
    return f"CAST(({render_per_year('y{y}', years, ' + ')}) / {len(years)} AS FLOAT)"


def mean_of_present(years: range) -> str:
    """Build SQL for the row-wise mean of the non-null years as a 32-bit float."""
    total = render_per_year("coalesce(y{y}, 0)", years, " + ")
    return f"CAST(({total}) / nullif(list_count([{render_per_year('y{y}', years)}]), 0) AS FLOAT)"


def normalize_text(expr: str) -> str:
    """Build SQL that lowercases a string expression and trims leading and trailing whitespace."""
    whitespace = r"[\t\n\v\f\r\x{85}\p{Z}]+"
    return f"lower(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'))"


def resolve_code(dimension: str, lookup_table: str) -> str:
    """Build SQL that resolves a `raw_panel` row to a lookup table code, by code or else by a unique name match."""
    lookup_name, raw_name = (
        normalize_text(f"nfc_normalize({table}.{dimension}_name)")
        for table in ("listed", "raw_panel")
    )
    code_col = f"{dimension}_code"
    return f"""coalesce(
        (SELECT {code_col} FROM {lookup_table} listed WHERE listed.{code_col} = raw_panel.{code_col}),
        (SELECT min({code_col}) FROM {lookup_table} listed WHERE {lookup_name} = nullif({raw_name}, '') HAVING count(*) = 1))"""


IS_STUDY_INDICATOR = f"indicator_name IN ({names(STUDY.values())})"
MEASURE_NAMES = names(map(measure_name, STUDY.values()))
ZERO_FILLED_MEAN = f"coalesce({mean_of(DECADE)}, 0::FLOAT)"


def matrix_of(source: str, mean_expr: str = ZERO_FILLED_MEAN) -> str:
    """Build SQL that pivots a panel table into the refined matrix, using short column names."""
    measures = [
        f"max({mean_expr}) FILTER (indicator_name = '{name}') AS avg_{short_name}"
        for short_name, name in STUDY.items()
    ]
    return f"""
    SELECT country_name AS country, {", ".join(measures)} FROM {source}
    WHERE country_name NOTNULL AND {IS_STUDY_INDICATOR} GROUP BY 1"""


MATRIX = f"matrix AS ({matrix_of('raw_panel')})"

MEASURE_VALUES = f"""{MATRIX}, measure_values AS (
    SELECT unnest([{MEASURE_NAMES}]) AS measure, country,
           unnest([{", ".join(f"avg_{short_name}" for short_name in STUDY)}]) AS avg_value
    FROM matrix)"""

REPORTS = f"""reports AS (
    SELECT * FROM (
        SELECT country_name, country_code, indicator_name, indicator_code,
               unnest([{render_per_year('{y}', PANEL_YEARS)}]) AS obs_year,
               unnest([{render_per_year('y{y}', PANEL_YEARS)}]) AS obs_value
        FROM raw_panel)
    WHERE obs_value NOTNULL)"""


def cells(
    country_col: str = "country_name", indicator_col: str = "indicator_name"
) -> str:
    """Build the `cells` CTE: the maximum reported value per country, indicator and year."""
    return f"""{REPORTS}, cells AS (
        SELECT {country_col}, {indicator_col}, obs_year, max(obs_value) AS obs_value FROM reports
        WHERE {country_col} NOTNULL AND {indicator_col} NOTNULL GROUP BY ALL)"""


def decade_means(country_col: str = "country_name") -> str:
    """Build the `means` CTE: each series' maximum decade mean among its rows with no missing years."""
    return f"""means AS (
        SELECT {country_col}, indicator_name, max({mean_of(DECADE)}) AS avg_value FROM raw_panel
        WHERE {country_col} NOTNULL AND indicator_name NOTNULL GROUP BY ALL HAVING avg_value NOTNULL)"""


ALL_PANEL_FILES = (
    "SELECT * FROM extracted_files WHERE ends_with(rel_path, '/panel.csv')"
)
LATEST_ONLY = """AND file_text NOTNULL
    QUALIFY row_number() OVER (PARTITION BY rel_path ORDER BY fetched_at DESC, file_id DESC) = 1"""
CURRENT_PANEL_FILES = f"{ALL_PANEL_FILES} {LATEST_ONLY}"
HAS_LABELS = "header[1] = 'Country Name' AND header[3] = 'Indicator Name'"


def try_cast_double(field: str) -> str:
    """Build SQL that casts a CSV field to double, returning null if it is not numeric."""
    pattern = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    return f"if(regexp_full_match({field}, '{pattern}'), TRY_CAST({field} AS DOUBLE), NULL)"


def parsed_files_ctes(files_query: str = CURRENT_PANEL_FILES) -> str:
    """Build the CSV parsing CTEs: `files`, `headers` and `records` (with `line_no`, `line`, `fields` and `header`)."""
    return rf"""files AS ({files_query}),
    file_lines AS (
        SELECT file_id, rel_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{{feff}}', ''), '\r?\n') AS lines
              FROM files)),
    split AS (
        SELECT *, [nullif(replace(regexp_extract(raw, '^,"(([^"]|"")*)', 1), '""', '"')
                          || regexp_replace(raw, '^,("([^"]|"")*"?)?', ''), '')
                   FOR raw IN regexp_extract_all(',' || line, ',("([^"]|"")*)?[^,]*')] AS fields
        FROM file_lines WHERE line <> ''),
    headers AS (SELECT file_id, min(line_no) AS header_no, arg_min(fields, line_no) AS header FROM split GROUP BY 1),
    records AS (
        SELECT *, fields[1] AS country_name, fields[3] AS indicator_name
        FROM split JOIN headers USING (file_id) WHERE line_no > header_no)"""


WINDOW_YEAR_COLUMNS = render_per_year(
    f"{try_cast_double(f'fields[len(header) - {TRUSTED_YEARS.stop} + {{y}}]')} AS y{{y}}",
    TRUSTED_YEARS,
)


def trusted_records_ctes(files_query: str = CURRENT_PANEL_FILES) -> str:
    """Build the `trusted` CTE: the study indicator records from accepted files, with their `file_id`."""
    return f"""{parsed_files_ctes(files_query)}, trusted AS (
        SELECT file_id, country_name, indicator_name, {WINDOW_YEAR_COLUMNS} FROM records
        WHERE {HAS_LABELS} AND header[-12:-2] = [{names(map(str, TRUSTED_YEARS))}] AND {IS_STUDY_INDICATOR})"""


def revised_panel(years: range, revisions: str = "cell_revisions") -> str:
    """Build the `unrevised` and `revised` panel CTEs for the given years, keyed by country and indicator code."""
    value_template = "if(list_contains(years, {y}), new_values[list_position(years, {y})], y{y}) AS y{y}"
    return f"""
    unrevised AS (
        SELECT country_code, indicator_code, {render_per_year('max(y{y}) AS y{y}', years)} FROM raw_panel
        WHERE country_code NOTNULL AND indicator_code NOTNULL GROUP BY 1, 2),
    winners AS (
        SELECT * FROM {revisions}
        WHERE country_code NOTNULL AND indicator_code NOTNULL AND obs_year BETWEEN {years[0]} AND {years[-1]}
        QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, obs_year
                                   ORDER BY published_at DESC, revision_id DESC) = 1),
    revised AS (
        SELECT country_code, indicator_code, {render_per_year(value_template, years)}, coalesce(len(years), 0)::INT AS n_revised
        FROM unrevised FULL JOIN (
            SELECT country_code, indicator_code, list(obs_year ORDER BY obs_year) AS years,
                   list(new_value ORDER BY obs_year) AS new_values
            FROM winners GROUP BY 1, 2) USING (country_code, indicator_code))"""
