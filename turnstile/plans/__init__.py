"""The reports, one module per business area.

``revenue`` (revenue fact, ledger, deferred revenue, commissions, prices), ``receivables`` (open items, ageing,
collections), ``billing`` (dues, recurring products, drafts), ``pos`` (drawers, card batches, deposits),
``membership`` (lifecycle, audits, mailing lists), ``usage`` (check-ins, child centre, sketches), ``packages``
(prepaid training), ``partners`` (reimbursement programmes, company accounts), ``quality`` (integrity and feed
checks, reconciliation, copies) and ``risk`` (churn model). Each report is a function of
``(spark, folder, <parameters>..., tables=None)`` returning a lazy DataFrame.
"""
