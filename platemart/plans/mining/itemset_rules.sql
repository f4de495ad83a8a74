-- Every split of a counted set into antecedent and consequent.
WITH counted AS {{itemset_counts}},
members AS (SELECT *, unnest(members) AS member FROM counted WHERE len(members) > 1),
splits AS (
    SELECT DISTINCT members, n, n_all, unnest([[member], [item FOR item IN members IF item <> member]]) AS given
    FROM members
)
SELECT array_to_string(given, ' + ') AS antecedent, array_to_string(implied.members, ' + ') AS consequent,
       splits.n / splits.n_all AS support, splits.n / premise.n AS confidence,
       splits.n * splits.n_all / (premise.n * implied.n) AS lift,
       splits.members, len(implied.members) AS n_implied
FROM splits
JOIN counted premise ON premise.members = given
JOIN counted implied ON implied.members = [item FOR item IN splits.members IF NOT list_contains(given, item)]
