"""Warehouse definition that connects each model to its upstream dependencies."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame

from tidebook.models import (
    accounts,
    billing,
    dates,
    finance,
    identity,
    leads,
    marketing,
    product,
    sales,
    staging,
    support,
)
from tidebook.rules import Rules

STAGING_MODELS = (
    "companies",
    "contacts",
    "deals",
    "engagements",
    "workspaces",
    "users",
    "events",
    "subscriptions",
    "invoices",
    "payments",
    "tickets",
)


class Warehouse:
    """Exposes the models as lazy DataFrames over one set of raw tables. See `tidebook.models` for their definitions.

    `read_raw` returns a flattened raw table by name, e.g. `Extract.read` or `Store.read`. Accessing a model builds
    its query plan from only the raw tables it depends on; nothing runs until an action is called on it.
    """

    def __init__(self, read_raw: Callable[[str], DataFrame], rules: Rules):
        self.raw = cache(read_raw)
        self.rules = rules

    def model(self, name: str) -> DataFrame:
        """Return the model with the given name."""
        self._require_model(name)
        return getattr(self, name)

    def use(self, name: str, df: DataFrame) -> None:
        """Override a model with `df`, usually a materialized copy, for all subsequent lookups."""
        self._require_model(name)
        setattr(self, name, df)

    def create_staging_views(self) -> None:
        """Register the staging models as temp views named `stg_companies`, `stg_users` and so on."""
        for name in STAGING_MODELS:
            self.model(name).createOrReplaceTempView(f"stg_{name}")

    def _require_model(self, name: str) -> None:
        if not isinstance(getattr(type(self), name, None), cached_property):
            raise ValueError(f"unknown model {name!r}")

    # Staging

    @cached_property
    def companies(self) -> DataFrame:
        return staging.companies(self.raw("crm_companies"))

    @cached_property
    def contacts(self) -> DataFrame:
        return staging.contacts(self.raw("crm_contacts"))

    @cached_property
    def deals(self) -> DataFrame:
        return staging.deals(self.raw("crm_deals"))

    @cached_property
    def engagements(self) -> DataFrame:
        return staging.engagements(self.raw("crm_engagements"))

    @cached_property
    def workspaces(self) -> DataFrame:
        return staging.workspaces(self.raw("app_workspaces"))

    @cached_property
    def users(self) -> DataFrame:
        return staging.users(self.raw("app_users"))

    @cached_property
    def events(self) -> DataFrame:
        return staging.events(self.raw("product_events"))

    @cached_property
    def subscriptions(self) -> DataFrame:
        return staging.subscriptions(self.raw("billing_subscriptions"))

    @cached_property
    def invoices(self) -> DataFrame:
        return staging.invoices(self.raw("billing_invoices"))

    @cached_property
    def payments(self) -> DataFrame:
        return staging.payments(self.raw("billing_payments"))

    @cached_property
    def tickets(self) -> DataFrame:
        return staging.tickets(self.raw("support_tickets"))

    # Identity

    @cached_property
    def workspace_accounts(self) -> DataFrame:
        return identity.workspace_accounts(self.workspaces)

    @cached_property
    def workspace_profiles(self) -> DataFrame:
        return identity.workspace_profiles(self.workspaces, self.companies)

    @cached_property
    def company_accounts(self) -> DataFrame:
        return identity.company_accounts(self.companies, self.workspaces)

    @cached_property
    def account_rows(self) -> DataFrame:
        return identity.account_rows(
            self.workspace_profiles, self.workspaces, self.companies
        )

    @cached_property
    def account_spine(self) -> DataFrame:
        return identity.account_spine(self.account_rows, self.workspace_accounts)

    @cached_property
    def flagged_users(self) -> DataFrame:
        return product.with_activity_flags(self.users, self.rules)

    @cached_property
    def user_accounts(self) -> DataFrame:
        return identity.user_accounts(
            self.flagged_users, self.workspace_accounts, self.companies, self.rules
        )

    @cached_property
    def primary_contacts(self) -> DataFrame:
        return identity.primary_contacts(self.contacts, self.rules)

    @cached_property
    def user_identity(self) -> DataFrame:
        return identity.user_identity(self.user_accounts, self.primary_contacts)

    @cached_property
    def user_dimension(self) -> DataFrame:
        return identity.user_dimension(self.user_identity)

    # Billing

    @cached_property
    def current_subscriptions(self) -> DataFrame:
        return billing.current_subscriptions(self.subscriptions, self.rules)

    @cached_property
    def first_payments(self) -> DataFrame:
        return billing.first_payments(self.payments)

    @cached_property
    def billing_summary(self) -> DataFrame:
        return billing.billing_summary(
            self.current_subscriptions, self.first_payments, self.rules
        )

    @cached_property
    def seat_utilization(self) -> DataFrame:
        return billing.seat_utilization(
            self.current_subscriptions, self.users, self.rules
        )

    @cached_property
    def worst_payment_failure(self) -> DataFrame:
        return billing.worst_payment_failure(
            self.payments, self.invoices, self.subscriptions
        )

    @cached_property
    def subscription_facts(self) -> DataFrame:
        return billing.subscription_facts(
            self.seat_utilization, self.workspace_profiles
        )

    @cached_property
    def trial_conversion(self) -> DataFrame:
        return billing.trial_conversion(
            self.billing_summary, self.workspace_profiles, self.rules
        )

    # Sales and marketing

    @cached_property
    def deals_enriched(self) -> DataFrame:
        return sales.enrich_deals(self.deals, self.rules)

    @cached_property
    def deal_rollup(self) -> DataFrame:
        return sales.deal_rollup(self.deals_enriched)

    @cached_property
    def engagement_rollup(self) -> DataFrame:
        return sales.engagement_rollup(self.engagements)

    @cached_property
    def crm_summary(self) -> DataFrame:
        return sales.crm_summary(self.deal_rollup, self.engagement_rollup)

    @cached_property
    def deal_facts(self) -> DataFrame:
        return sales.deal_facts(self.deals_enriched, self.account_health)

    @cached_property
    def sales_activities(self) -> DataFrame:
        return sales.sales_activities(self.engagements, self.company_accounts)

    @cached_property
    def funnel_positions(self) -> DataFrame:
        return marketing.funnel_positions(self.companies, self.rules)

    @cached_property
    def lead_funnel(self) -> DataFrame:
        return marketing.lead_funnel(
            self.funnel_positions,
            self.workspace_accounts,
            self.product_summary,
            self.current_subscriptions,
        )

    @cached_property
    def first_touch_attribution(self) -> DataFrame:
        return marketing.first_touch_attribution(self.scored_accounts, self.deal_rollup)

    # Product and support

    @cached_property
    def event_milestones(self) -> DataFrame:
        return product.event_milestones(self.events)

    @cached_property
    def product_summary(self) -> DataFrame:
        return product.product_summary(self.flagged_users, self.events, self.rules)

    @cached_property
    def trial_progress(self) -> DataFrame:
        return product.trial_progress(
            self.account_rows, self.product_summary, self.rules
        )

    @cached_property
    def product_activation(self) -> DataFrame:
        return product.product_activation(self.trial_progress, self.user_accounts)

    @cached_property
    def weekly_feature_usage(self) -> DataFrame:
        return product.weekly_feature_usage(
            self.events, self.workspace_segments, self.rules
        )

    @cached_property
    def pql_intent(self) -> DataFrame:
        return leads.pql_intent(self.trial_progress, self.rules)

    @cached_property
    def pql_signals(self) -> DataFrame:
        return leads.pql_signals(
            accounts.score_accounts(
                self.pql_intent, self.current_subscriptions, self.rules
            )
        )

    @cached_property
    def support_summary(self) -> DataFrame:
        return support.support_summary(self.tickets, self.user_accounts, self.rules)

    # Accounts

    @cached_property
    def workspace_segments(self) -> DataFrame:
        return accounts.workspace_segments(
            self.workspace_accounts, self.current_subscriptions, self.rules
        )

    @cached_property
    def scored_accounts(self) -> DataFrame:
        return accounts.score_accounts(
            self.account_rows, self.current_subscriptions, self.rules
        )

    @cached_property
    def account_health(self) -> DataFrame:
        return accounts.account_health(
            self.scored_accounts,
            self.product_summary,
            self.support_summary,
            self.deal_rollup,
            self.rules,
        )

    @cached_property
    def customer_success_accounts(self) -> DataFrame:
        return accounts.filter_subscribers(self.account_health)

    @cached_property
    def account_dimension(self) -> DataFrame:
        return accounts.account_dimension(
            self.account_health,
            self.billing_summary,
            self.worst_payment_failure,
            self.engagement_rollup,
            self.rules,
        )

    @cached_property
    def health_signal_vote(self) -> DataFrame:
        return accounts.health_signal_vote(
            self.workspaces,
            self.current_subscriptions,
            self.event_milestones,
            self.rules,
        )

    # Finance

    @cached_property
    def monthly_mrr(self) -> DataFrame:
        return finance.monthly_mrr(self.invoices, self.subscriptions)

    @cached_property
    def account_month_grid(self) -> DataFrame:
        return finance.account_month_grid(
            self.invoices, self.subscriptions, self.workspace_accounts, self.rules
        )

    @cached_property
    def mrr_waterfall(self) -> DataFrame:
        invoices = finance.filter_reported_invoices(self.invoices, self.rules)
        grid = finance.account_month_grid(
            invoices, self.subscriptions, self.workspace_accounts, self.rules
        )
        return finance.mrr_waterfall(grid)

    @cached_property
    def arr_movements(self) -> DataFrame:
        return finance.arr_movements(self.mrr_waterfall, self.workspace_profiles)

    @cached_property
    def revenue_retention(self) -> DataFrame:
        return finance.revenue_retention(self.mrr_waterfall, self.rules)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return finance.cohort_retention(self.mrr_waterfall, self.rules)

    @cached_property
    def unit_economics(self) -> DataFrame:
        return finance.unit_economics(
            self.current_subscriptions,
            self.workspace_segments,
            self.revenue_retention,
            self.rules,
        )

    # Calendar

    @cached_property
    def run_date(self) -> DataFrame:
        return dates.run_date(self.raw("billing_invoices"))

    @cached_property
    def date_dimension(self) -> DataFrame:
        return dates.date_dimension(self.run_date, self.rules)

    @cached_property
    def time_spine(self) -> DataFrame:
        return dates.build_date_spine(self.run_date)
