-- uses: rule_verdicts
SELECT * FROM rule_verdicts WHERE code LIKE '2.%'
