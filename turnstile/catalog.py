"""Catalogue of the reports: name -> function of ``(spark, data_folder)``.

Every function reads the source tables from the folder (one Parquet file or
folder per table) with the default parameters of its report and returns a lazy
DataFrame. Call the functions in ``turnstile.plans`` and ``turnstile.loads``
directly to pass other parameters or ready-made frames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from turnstile import loads
from turnstile.plans import billing, membership, packages, partners, picklists, pos, quality, receivables, revenue, risk, usage
from turnstile.streaming import access_watch, checkin_stream


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        # Revenue and ledger
        "revenue_summary_load": loads.revenue_summary_load_query,
        "refund_attribution": revenue.refund_attribution,
        "interclub_refund_owed": revenue.interclub_refund_owed,
        "discount_slots": revenue.discount_slots,
        "gl_posting_detail_load": loads.gl_posting_detail_load_query,
        "gl_journal": revenue.gl_journal,
        "deferred_revenue_allocation": revenue.deferred_revenue_allocation,
        "deferred_revenue_journal": revenue.deferred_revenue_journal,
        "deferred_revenue_report": revenue.deferred_revenue_report,
        "sales_by_department": revenue.sales_by_department,
        "reporting_hierarchy_sales": revenue.reporting_hierarchy_sales,
        "hierarchy_selection": revenue.hierarchy_selection,
        "product_affinity": revenue.product_affinity,
        "revenue_restatement": loads.revenue_restatement,
        "month_end_close": loads.month_end_close,
        "transaction_detail": revenue.transaction_detail,
        "commission_split": revenue.commission_split,
        "commission_sales_load": loads.commission_sales_load_query,
        "payroll_revenue": revenue.payroll_revenue,
        "price_list": revenue.price_list,
        "price_overrides": revenue.price_overrides,
        "top_member_spend": revenue.top_member_spend,
        "revenue_report": revenue.revenue_report,
        "revenue_in_usd": revenue.revenue_in_usd,
        "daily_product_revenue_load": loads.daily_product_revenue_load_query,
        # Receivables
        "open_item_allocation": receivables.open_item_allocation,
        "delinquent_aging": receivables.delinquent_aging,
        "credit_balance_aging": receivables.credit_balance_aging,
        "delinquency_cohorts": receivables.delinquency_cohorts,
        "delinquency_snapshot_load": loads.delinquency_snapshot_load_query,
        "collections_waterfall": receivables.collections_waterfall,
        "collections_by_category": receivables.collections_by_category,
        "collections_call_list": receivables.collections_call_list,
        "unpaid_recurring_products": receivables.unpaid_recurring_products,
        "member_statement": receivables.member_statement,
        "nonpayment_changes": receivables.nonpayment_changes,
        "nonpayment_candidates": receivables.nonpayment_candidates,
        # Recurring billing and drafts
        "dues_assessed": billing.dues_assessed,
        "dues_projection": billing.dues_projection,
        "junior_dues_charges": billing.junior_dues_charges,
        "recurring_forecast": billing.recurring_forecast,
        "recurring_status": billing.recurring_status,
        "draft_projection": billing.draft_projection,
        "draft_summary_export": loads.draft_summary_export_query,
        "returns_and_chargebacks": billing.returns_and_chargebacks,
        "draft_recovery": billing.draft_recovery,
        "expiring_cards": billing.expiring_cards,
        "approved_draft_products": billing.approved_draft_products,
        "junior_dues_proration": billing.junior_dues_proration,
        # Point of sale
        "drawer_detail": pos.drawer_detail,
        "drawer_over_short": pos.drawer_over_short,
        "missed_closes": pos.missed_closes,
        "card_batch_status": pos.card_batch_status,
        "card_exceptions": pos.card_exceptions,
        "gift_card_activity": pos.gift_card_activity,
        "daily_deposits": pos.daily_deposits,
        # Membership lifecycle
        "membership_profile": membership.membership_profile,
        "account_event_list": membership.account_event_list,
        "membership_rollforward": membership.membership_rollforward,
        "daily_sales_summary_load": loads.daily_sales_summary_load_query,
        "cash_reductions": membership.cash_reductions,
        "cancellations": membership.cancellations,
        "membership_tenure": membership.membership_tenure,
        "eligibility_audit": membership.eligibility_audit,
        "enrollment_fees": membership.enrollment_fees,
        "todays_business": membership.todays_business,
        "email_domain_coverage": membership.email_domain_coverage,
        "account_messages": membership.account_messages,
        "interest_profile": membership.interest_profile,
        "fulfilment": membership.fulfilment,
        "contact_list": membership.contact_list,
        "purge_candidates": membership.purge_candidates,
        "subscription_mailing_list": membership.subscription_mailing_list,
        "leads_and_joins": membership.leads_and_joins,
        "new_member_audience": membership.new_member_audience,
        "membership_composition": membership.membership_composition,
        "advisor_sales": membership.advisor_sales,
        # Facility usage
        "usage_summary": usage.usage_summary,
        "usage_quarter_hours": usage.usage_quarter_hours,
        "usage_demographics": usage.usage_demographics,
        "low_usage_new_members": usage.low_usage_new_members,
        "dormant_members": usage.dormant_members,
        "newly_dormant_members": usage.newly_dormant_members,
        "declining_usage": usage.declining_usage,
        "away_usage": usage.away_usage,
        "occupancy": usage.occupancy,
        "child_center_age_occupancy": usage.child_center_age_occupancy,
        "overstays": usage.overstays,
        "guest_usage": usage.guest_usage,
        "feed_freshness": usage.feed_freshness,
        "purchases_with_visits": usage.purchases_with_visits,
        "approx_club_reach": usage.approx_club_reach,
        "trailing_active_visitors": usage.trailing_active_visitors,
        "visit_percentiles": usage.visit_percentiles,
        "child_checkins": usage.child_checkins,
        "new_member_milestones": usage.new_member_milestones,
        "checkin_ingest": loads.checkin_ingest_query,
        "checkin_stream_club_day": checkin_stream.checkin_stream_club_day,
        "checkins_without_access": access_watch.checkins_without_access,
        # Packages
        "package_activity": packages.package_activity,
        "outstanding_sessions": packages.outstanding_sessions,
        "invalid_sessions": packages.invalid_sessions,
        "old_new_business": packages.old_new_business,
        "penetration": packages.penetration,
        "new_joiner_purchases": packages.new_joiner_purchases,
        "session_statistics": packages.session_statistics,
        "product_handoffs": packages.product_handoffs,
        "packages_without_renewal": packages.packages_without_renewal,
        "booking_reports": packages.booking_reports,
        # Partner programmes
        "reimbursement_qualification_export": loads.reimbursement_qualification_export_query,
        "reimbursement_visit_days": partners.reimbursement_visit_days,
        "debounced_visits": partners.debounced_visits,
        "program_participation_load": loads.program_participation_load_query,
        "attrition_rates": partners.attrition_rates,
        "corporate_usage": partners.corporate_usage,
        "corporate_engagement": partners.corporate_engagement,
        "corporate_compensation": partners.corporate_compensation,
        "enrolment_classification": partners.enrolment_classification,
        "programme_visits": partners.programme_visits,
        "copay_report": partners.copay_report,
        # Data quality
        "dimension_lists": picklists.dimension_lists,
        "integrity_checks": quality.integrity_checks,
        "transaction_feed_check": quality.transaction_feed_check,
        "checkin_clock_check": quality.checkin_clock_check,
        "reconcile_balances": quality.reconcile_balances,
        "current_employee_record": quality.current_employee_record,
        "churn_risk": risk.churn_risk,
    }
