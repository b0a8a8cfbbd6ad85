-- uses: partner_notices
SELECT * FROM partner_notices
