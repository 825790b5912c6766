"""A starter set of labelled findings for the secret scan, for use until reviewers have labelled some.

All values are made up from hashes of row numbers; none is a real credential.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

N_FINDINGS = 8000


def starter_findings(spark: SparkSession) -> DataFrame:
    """``path, before, value, after, is_secret`` in the form in which reviewers label findings."""
    spark.range(N_FINDINGS).createOrReplaceTempView("finding_numbers")
    # Columns: before, value, after, whether it is a secret; h, b: made-up hexadecimal and base64 digits. A simple
    # password is doubtful: it counts as a secret, but not among tests and documentation.
    return spark.sql(r"""
        WITH made AS (
          SELECT id, sha1(string(id)) AS h, base64(unhex(sha2(string(id), 256))) AS b,
                 pmod(hash(id), 7) AS p, substr(translate(sha1(concat('w', id)), '0123456789', 'ghijklmnop'), 1, 4 + id % 9) AS w
          FROM finding_numbers),
        cases AS (
          SELECT id, p, w, posexplode(array(
            array(' token = "', h, '"', 'yes'), array(' TOKEN=', h, ' ', 'yes'),
            array(' password = "', concat(w, 1000 + id % 9000), '"', 'doubtful'),
            array(' api_key: ', upper(substr(translate(b, '+/=', 'XYZ'), 1, 20)), ' ', 'yes'),
            array(' password = "', concat(substr(b, 1, 10 + id % 8), '7'), '"', 'yes'),
            array(' secret=', b, ' ', 'yes'), array(' Authorization: Bearer ', concat('eyJ0', b), ' ', 'yes'),
            array(' access_key = ''', substr(h, 1, 32), '''', 'yes'),
            array(' DB_PASSWORD="', concat(initcap(w), id % 10, substr(w, 1, 3), '&', id % 7), '"', 'yes'),
            array(' SMTP_PASSWORD=', concat(initcap(w), '#', id % 100, upper(substr(w, 2, 2))), ' ', 'yes'),
            array(' "adminPassword": "', concat(w, initcap(substr(w, 1, 4)), '!'), '"', 'yes'),
            array(' clientSecret: ''', substr(translate(b, '+/=', 'XYZ'), 3, 12 + id % 20), '''', 'yes'),
            array(' secret_key=', substr(translate(b, '+/=', 'XYZ'), 5, 10 + id % 20), ' ', 'yes'),
            array(' ', concat('ghp_', substr(translate(b, '+/=', 'XYZ'), 1, 36)), ' ', 'yes'),
            array(concat(' url: postgres://', w, ':'), concat(w, id % 1000), '@db', 'doubtful'),
            array(' mysql://root:', concat(substr(b, 1, 8), '!'), '@', 'yes'),
            array(' Authorization: Bearer ', translate(substr(b, 1, 30), '0123456789+/=', 'abcdefghijklm'), ' ', 'yes'),
            array(' -----BEGIN RSA PRIVATE KEY-----', concat('\n', b, '\n', reverse(b), '\n'), '-----END', 'yes'),
            array(' password = "', concat(substr(b, 1, 6), ',', w), '"', 'yes'),
            array(' http://localhost:', concat(w, 8000 + id % 1000), '@', 'no'), array(' ftp://user:', '${PASSWORD}', '@', 'no'),
            array(' bearer ', concat('authentication-', w), ' ', 'no'),
            array(' commit ', h, ' ', 'no'), array(' sha256: ', h, ' ', 'no'), array(' etag "', substr(h, 1, 32), '"', 'no'),
            array(' ', string(4000000000000000 + abs(xxhash64(id)) % 999999999999999), ' ', 'no'),
            array(' ', concat(w, w, w, w, w, '-', id % 90), ' ', 'no'), array(' ', h, ' ', 'no'),
            array(' token = "', concat('your_api_token_here_', id % 100), '"', 'no'),
            array(' password: ', concat('example-password-', id % 1000), ' ', 'no'),
            array(' secret = "', 'xxxxxxxxxxxx1234', '"', 'no'), array(' token: ', concat(w, w, w), ' ', 'no'),
            array(' token_file = "', concat(w, '/', substr(w, 1, 4), '.json'), '"', 'no'),
            array(' userPassword = ', concat('request.', w, '.get(', substr(w, 1, 3), ')'), ' ', 'no'),
            array(' dbPassword: ', concat('${', upper(w), '_PASSWORD}'), ' ', 'no'),
            array(' passwordField: "', concat('user-password-', w), '"', 'no'),
            array(' max_tokens_key: ', concat(w, substr(w, 1, 4)), ' ', 'no'),
            array(' API_TOKEN="', concat('replace-with-your-token-', id % 10), '"', 'no'),
            array(' src="', concat('/static/js/main-', substr(h, 1, 8), '/index'), '"', 'no'),
            array(' id ', concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 12)), ' ', 'no')
          )) AS (k, c) FROM made)
        SELECT CASE p WHEN 0 THEN 'tests/fixtures/keys' WHEN 1 THEN 'docs/setup' ELSE concat('src', id % 40) END AS path,
               concat(w, element_at(array('', ' ', '\n', '(', '{', '- ', ' export', '. '), 1 + pmod(hash(id, 'before'), 8)), c[0]) AS before,
               c[1] AS value,
               concat(c[2], element_at(array('', ' ', '\n', ')', '}', ';', ',', '. '), 1 + pmod(hash(id, 'after'), 8)), w) AS after,
               c[3] = 'yes' OR (c[3] = 'doubtful' AND p > 1) AS is_secret
        FROM cases WHERE id % 40 = k""")
