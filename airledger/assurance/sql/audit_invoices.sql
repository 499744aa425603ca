SELECT invoice_id, finding, total_amount_due, paid,
       if(finding = 'BILLED_TWICE', earlier_id, NULL) AS other_invoice_id
FROM (
    SELECT *, unnest([
        if(status IS NULL, 'NO_STATUS', NULL),
        if(status = 'PAID' AND total_amount_due > 0, 'PAID_WITH_BALANCE', NULL),
        if(status <> 'PAID' AND total_amount_due = 0 AND paid > 0, 'SETTLED_NOT_PAID', NULL),
        if(status = 'UNPAID' AND paid > 0, 'UNPAID_WITH_PAYMENTS', NULL),
        if(status = 'PARTIALLY_PAID' AND paid = 0, 'PARTIAL_WITHOUT_PAYMENTS', NULL),
        if(earlier_id IS NOT NULL, 'BILLED_TWICE', NULL)
    ]) AS finding
    FROM (
        SELECT i.*, min(e.invoice_id) AS earlier_id
        FROM {billed_invoices} AS i
        LEFT JOIN invoices AS e
            ON e.subscriber_id = i.subscriber_id AND e.invoice_id < i.invoice_id
           AND e.billing_period_start <= i.billing_period_end
           AND e.billing_period_end >= i.billing_period_start
        GROUP BY ALL
    )
)
WHERE finding IS NOT NULL
